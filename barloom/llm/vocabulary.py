"""Shared tokenizer utilities: vocabulary files, pre-tokenization and a word cache."""

import os
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.errors import MissingInputError
from barloom.llm import arrays

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 48

# The cache is queried once per distinct word in a slice, so larger slices need fewer lookups.
CACHED_SLICE_BYTES = 6 << 20


def get_vocabulary_path(file_name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise MissingInputError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def get_normal_pieces(processor) -> dict[str, int]:
    """Map SentencePiece pieces to ids, excluding control, unknown, unused and byte pieces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    piece_ids = (
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    )
    return {processor.id_to_piece(piece_id): piece_id for piece_id in piece_ids}


def has_cross_word_pieces(pieces: Iterable[str]) -> bool:
    """Return whether any piece spans a word boundary."""
    return any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in pieces
    )


def build_piece_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that straddle a character boundary no piece spans."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for piece in pieces:
        encoded = list(piece.encode())
        is_boundary[encoded[:-1], encoded[1:]] = False
    return is_boundary


def pre_tokenize(
    normalized_texts: list[str],
    skip_word_split: bool = False,
    boundary_table: np.ndarray | None = None,
) -> pa.Array:
    """Split texts at any piece boundaries and, unless ``skip_word_split``, before word markers."""
    offsets, data = arrays.unpack_bytes(pa.array(normalized_texts, pa.large_string()))
    first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(data == first_byte)
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == second_byte)
        & (data[marker_offsets + 2] == third_byte)
    ]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = (
        not skip_word_split
    )
    is_split[offsets] = True
    if boundary_table is not None:
        is_split[1:-1] |= boundary_table.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
    split_offsets = np.flatnonzero(is_split)
    return arrays.pack_lists(
        np.searchsorted(split_offsets, offsets),
        arrays.pack_strings(split_offsets, data),
    )


class WordCache:
    """Encodes word lists, keeping a bounded cache of token ids for short words.

    Eviction is LIFO, because frequent words tend to be cached early.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[list[int]]],
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._packed_ids: dict[bytes, bytes] = {}

    def encode(self, word_lists: pa.Array) -> pa.Array:
        """Return the concatenated int32 token ids for each list of words."""
        list_offsets, words = arrays.unpack_lists(word_lists)
        words = pc.dictionary_encode(words)
        unique_words = arrays.to_list(words.dictionary.cast(pa.large_binary()))
        packed = list(map(self._packed_ids.get, unique_words))
        if cache_misses := [idx for idx, ids in enumerate(packed) if ids is None]:
            while (
                self._packed_ids
                and len(self._packed_ids) + len(cache_misses) > self._capacity
            ):
                self._packed_ids.popitem()
            encoded = self._encode_words(
                arrays.to_list(words.dictionary.take(cache_misses))
            )
            for idx, ids in zip(cache_misses, encoded, strict=True):
                packed[idx] = array("i", ids).tobytes()
                if len(unique_words[idx]) <= _MAX_CACHED_WORD_LENGTH:
                    self._packed_ids[unique_words[idx]] = packed[idx]
        offsets, data = arrays.unpack_bytes(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return arrays.pack_lists(offsets[list_offsets] // 4, data.view(np.int32))
