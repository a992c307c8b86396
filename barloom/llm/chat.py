"""Format conversations as training text with a loss mask, using vectorized Arrow operations.

A turn has five segments: the start marker, the role, a newline, the text and the end marker.
Their lengths determine the output offsets, and each column of segments is scattered into one
preallocated Arrow buffer that backs the result. No string is built per turn.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm import arrays

_CONTROL_TOKEN_PATTERN = re.compile(r"<\|[^<\n]*")
_ESCAPED_PREFIX_PATTERN = re.compile(r"<\\(\\*\|)")
_GROUP_KEYS = ["conv_id", "section", "part"]
_TEXT_SEGMENT = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and the roles to train on. Control tokens must begin with ``<|``."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        if not all(
            map(_CONTROL_TOKEN_PATTERN.fullmatch, (self.turn_start, self.turn_end))
        ):
            raise ValueError(
                "A control string begins with '<|' and has no other '<' or line break"
            )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 4096,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``section``, ``part``, ``n_turns``, the formatted ``text`` and
    ``loss_spans``, the ``[start, end)`` code point range of each trained turn's text.
    A typical conversation is one row, with section and part 0. A very long one is distributed
    across tasks in sections of ``section_turns`` turn numbers, and split at turn boundaries into
    parts of about ``part_bytes``. Concatenate its rows by section and part to reconstruct it.

    Inside a text, ``<|`` is escaped as ``<\\|``, and existing backslashes between the two gain one
    more, so no text can inject a control token and ``parse_turns`` restores it exactly.

    A null role or text is treated as empty, a null turn sorts first, and null ids form one
    conversation. Ties on turn are broken by role and text, and duplicate rows are kept as separate
    turns. Other columns are ignored, and empty input returns no rows.
    """
    section = F.greatest(F.floor(F.col("turn") / section_turns), F.lit(0)).alias(
        "section"
    )
    sanitized_cols = {name: arrays.sanitize_text(name) for name in ("role", "text")}
    df = turns.select("conv_id", section, "turn", *sanitized_cols).withColumns(
        sanitized_cols
    )

    sort_cols = ["turn", "role", "text"]
    turn_bytes = (
        F.octet_length("role") + F.octet_length("text") + len(template.turn_start)
    )
    window = Window.partitionBy("conv_id", "section").orderBy(*sort_cols)
    preceding_bytes = (
        F.sum(turn_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    df = df.withColumn("part", F.floor(preceding_bytes / part_bytes))
    df = df.sortWithinPartitions("conv_id", "section", *sort_cols).drop("turn")

    schema = (
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, section long, part long, "
        "n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
    )
    return df.mapInArrow(partial(_format_batches, template), schema)


def unescape(text: str) -> str:
    """Reverse the control token escaping applied to a turn's text."""
    return _ESCAPED_PREFIX_PATTERN.sub(r"<\1", text)


def parse_turns(
    formatted: str, template: ChatTemplate = ChatTemplate()
) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    turns = []
    position = 0
    terminator = template.turn_end + "\n"
    while position < len(formatted):
        if not formatted.startswith(template.turn_start, position):
            raise ValueError(f"No turn starts at character {position}")
        role_end = formatted.index("\n", position)
        text_end = formatted.index(terminator, role_end)
        role = unquote(formatted[position + len(template.turn_start) : role_end])
        turns.append((role, unescape(formatted[role_end + 1 : text_end])))
        position = text_end + len(terminator)
    return turns


def _format_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for turns in arrays.rebatch_by_group(batches, _GROUP_KEYS):
        group_offsets = arrays.group_offsets(turns, _GROUP_KEYS)
        for group_slice in arrays.iter_slices(
            arrays.unpack_bytes(turns["text"])[0][group_offsets]
        ):
            offsets = group_offsets[group_slice.start : group_slice.stop + 1]
            yield _format_turn_groups(
                turns[offsets[0] : offsets[-1]], offsets - offsets[0], template
            )


def _format_turn_groups(
    turns: pa.RecordBatch, group_offsets: np.ndarray, template: ChatTemplate
) -> pa.RecordBatch:
    """Format each group of turns delimited by ``group_offsets`` as one row."""
    roles = turns["role"]
    for unsafe_char in "%<\n":
        roles = pc.replace_substring(roles, unsafe_char, f"%{ord(unsafe_char):02X}")
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        roles,
        pa.repeat("\n", len(turns)),
        pc.replace_substring_regex(turns["text"], r"<(\\*\|)", r"<\\\1"),
        pa.repeat(template.turn_end + "\n", len(turns)),
    ]
    n_segments = len(segments)

    def compute_offsets(length_func) -> np.ndarray:
        return arrays.lengths_to_offsets(
            np.column_stack([length_func(segment) for segment in segments]).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for index, segment in enumerate(segments):
        _scatter_strings(
            segment, byte_offsets[index:-1:n_segments], np.frombuffer(buffer, np.uint8)
        )

    char_offsets = compute_offsets(pc.utf8_length)
    group_start = np.repeat(
        char_offsets[group_offsets[:-1] * n_segments], np.diff(group_offsets)
    )
    start = char_offsets[_TEXT_SEGMENT::n_segments] - group_start
    end = char_offsets[_TEXT_SEGMENT + 1 :: n_segments] - group_start
    end += len(template.turn_end) * template.train_on_turn_end
    is_trained = pc.is_in(
        turns["role"], pa.array(template.trained_roles, turns["role"].type)
    )
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"]).filter(
        is_trained
    )

    columns = {key: turns[key].take(group_offsets[:-1]) for key in _GROUP_KEYS} | {
        "n_turns": np.diff(group_offsets),
        "text": arrays.pack_strings(byte_offsets[group_offsets * n_segments], buffer),
        "loss_spans": arrays.pack_lists(
            arrays.lengths_to_offsets(np.asarray(is_trained))[group_offsets], spans
        ),
    }
    return pa.record_batch(columns)


def _scatter_strings(
    strings: pa.Array, target_offsets: np.ndarray, target: np.ndarray
) -> None:
    """Copy each string to its offset in ``target``, in chunks to bound the index array's size."""
    offsets, data = arrays.unpack_bytes(strings)
    for chunk_start in range(0, len(data), arrays.SLICE_BYTES):
        chunk_offsets = offsets.clip(chunk_start, chunk_start + arrays.SLICE_BYTES)
        indices = arrays.ranges(
            target_offsets + chunk_offsets[:-1] - offsets[:-1], np.diff(chunk_offsets)
        )
        target[indices] = data[chunk_start : chunk_start + arrays.SLICE_BYTES]
