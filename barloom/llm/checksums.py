"""Vectorized masked CRC-32C checksums for batches of messages.

A CRC is linear and unaffected by leading zeros. All messages are therefore split into short groups
of words that are folded in parallel, and the groups' remainders are folded again in the same way.
"""

from collections.abc import Sequence
from functools import reduce
from operator import xor

import numpy as np

from barloom.llm import arrays

# The reflected Castagnoli polynomial, and the constant that TFRecord files add to a rotated CRC.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

_GROUP_SIZE = 16


def _build_word_shift_table() -> np.ndarray:
    """Build the per-byte lookup table that advances a CRC remainder by four zero bytes."""
    table = np.arange(256, dtype="<u4") << np.array([[0], [8], [16], [24]], "<u4")
    for _ in range(32):
        table = (table >> 1) ^ ((table & 1) * np.uint32(POLYNOMIAL))
    return table


def _compute_init_prefix() -> bytes:
    """Return the four bytes that turn a zero remainder into the standard all-ones initial value."""
    state = 0xFFFFFFFF
    for _ in range(32):
        state = (state ^ POLYNOMIAL) << 1 | 1 if state >> 31 else state << 1
    return state.to_bytes(4, "little")


_WORD_SHIFT = _build_word_shift_table()
_PRESET = _compute_init_prefix()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message."""
    padded = [bytes(-len(message) % 4) + _PRESET + message for message in messages]
    words = np.frombuffer(b"".join(padded), "<u4")
    word_counts = np.fromiter(map(len, padded), np.int64) // 4
    table = _WORD_SHIFT
    while len(words) > len(messages):
        group_counts = -(-word_counts // _GROUP_SIZE)
        aligned = np.zeros(_GROUP_SIZE * group_counts.sum(), "<u4")
        aligned[
            arrays.ranges(
                _GROUP_SIZE * np.cumsum(group_counts) - word_counts, word_counts
            )
        ] = words
        words, *remaining_columns = aligned.reshape(-1, _GROUP_SIZE).T
        group_shift = table.ravel()
        for column in remaining_columns:
            words = _apply_shift_table(table, words) ^ column
            group_shift = _apply_shift_table(table, group_shift)
        word_counts = group_counts
        table = group_shift.reshape(table.shape)
    return ~_apply_shift_table(_WORD_SHIFT, words)


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute masked CRC-32C checksums, which stay reliable for data with embedded CRCs."""
    crc = crc32c(messages)
    return ((crc >> 15) | (crc << 17)) + np.uint32(MASK_DELTA)


def _apply_shift_table(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    byte_columns = np.ascontiguousarray(words).view(np.uint8).reshape(-1, 4).T
    return reduce(xor, map(np.take, table, byte_columns))
