"""Helpers for ragged Arrow and NumPy arrays, and text UDFs that process bounded-size slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barloom.functions.scalar import ColumnOrName

SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer array. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data bytes of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_strings(offsets: np.ndarray, data: np.ndarray | pa.Buffer) -> pa.Array:
    """Build a string array from offsets and UTF-8 bytes, without copying the bytes."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the zero-based offsets and flattened values of a list array. Nulls count as empty."""
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def pack_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def iter_slices(offsets: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that span about ``target_size`` offset units. Rows are never split."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(offsets) - 1]))


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of groups of consecutive rows with equal keys. Nulls compare equal."""
    is_group_start = np.zeros(batch.num_rows, bool)
    for key in keys:
        codes = pc.dictionary_encode(
            batch[key], null_encoding="encode"
        ).indices.to_numpy()
        is_group_start |= np.diff(codes, prepend=-1) != 0
    return np.append(np.flatnonzero(is_group_start), batch.num_rows)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans two batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(combined, keys)[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: ColumnOrName, result_type: str
) -> Column:
    """Apply a vectorized function to a text column as an Arrow UDF, without a shuffle.

    ``func`` receives a few megabytes of whole texts at a time, so its memory use does not depend
    on Spark's batch size. The texts are first cleaned with ``sanitize_text``.

    Each batch is copied several times on its way to Python, all off-heap. The session's Arrow
    batch size limit is therefore set to two slices unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, 2 * SLICE_BYTES)

    @F.arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(unpack_bytes(texts)[0]):
                yield func(texts[row_slice])

    return map_slices(sanitize_text(text))
