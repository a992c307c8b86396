"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

All numbers are little-endian. A ``.records`` file is a sequence of frames, as in TFRecord::

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload

A payload consists of an int64 ``doc_id``, a validity byte (0 if the id is null), one byte for the
token id width (2 or 4), and the token ids. The matching ``.index`` file holds three int64 values
per record: the frame's offset, its length and its token count.

The ``_manifest`` table lists the files in order. It is written last and readers rely on it
exclusively, so orphaned files from failed or retried tasks are never read.
"""

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import InputError, OutputPathConflictError
from barloom.llm import arrays, workers
from barloom.llm.checksums import masked_crc32c
from barloom.llm.text_encoder import TextEncoder
from barloom.llm.vocabulary import CACHED_SLICE_BYTES
from barloom.schemas import LONG, STRING, build_schema
from barloom.sources import storage
from barloom.sources.tables import (
    create_local_table,
    materialize,
    read_table,
    write_table,
)
from barloom.sources.task_files import ExecutorDir, get_executor_dir

FILE_BYTES = 1 << 30
SPLIT_TOKENS = 1 << 25

_FILE_STATS_SCHEMA = build_schema(file=STRING, n_records=LONG, n_tokens=LONG)
MANIFEST_SCHEMA = build_schema(_FILE_STATS_SCHEMA, first_record=LONG, first_token=LONG)

_PAYLOAD_HEADER_FORMAT = "<q?B"
_PAYLOAD_SLICE = slice(struct.calcsize("<QI"), -struct.calcsize("<I"))
_INDEX_SCHEMA = "file string, offset long, length long, record_no long, start long"


class CorruptRecordError(InputError, ValueError):
    """Raised when a record fails length or checksum validation."""


def write_token_records(
    sequences_df: DataFrame,
    path: str,
    end_id: int | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write rows of ``doc_id`` and ``ids`` to an empty directory and return the manifest.

    Records are sorted by ``doc_id`` ascending, nulls first, with ties broken by content hash.
    ``end_id``, if given, is appended to each record. Every row is written, including duplicates.
    A null array is treated as empty, null token ids are dropped, and a negative token id raises an
    error. Other columns are ignored, and an empty input produces an empty manifest.
    """
    ids = F.array_compact(F.col("ids").cast("array<int>")).alias("content")

    def iter_id_slices(id_lists: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        return (
            (rows, id_lists[rows])
            for rows in arrays.iter_slices(4 * arrays.unpack_lists(id_lists)[0])
        )

    return _write_records(
        sequences_df.select("doc_id", ids), path, iter_id_slices, end_id, file_bytes
    )


def write_tokenized(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text`` and write them as ``write_token_records`` does.

    A null text is treated as empty. Texts are encoded in the write task with a ``tokenizers``
    tokenizer file, so each is encoded only once and the token ids never pass through Spark.
    """
    get_encoder = workers.broadcast_file_factory(tokenizer_path, TextEncoder)
    text = arrays.sanitize_text("text").alias("content")

    def encode_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        for rows in arrays.iter_slices(
            arrays.unpack_bytes(texts)[0], CACHED_SLICE_BYTES
        ):
            yield rows, get_encoder().encode(texts[rows])

    return _write_records(
        documents_df.select("doc_id", text), path, encode_slices, end_id, file_bytes
    )


def read_token_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
    split_tokens: int = SPLIT_TOKENS,
) -> DataFrame:
    """Read each record's ``doc_id``, ``record_no``, ``start`` (global token offset) and ``ids``.

    Both checksums are verified. With ``shuffle_seed``, rows are returned in a reproducible random
    order: only the index is shuffled, and each record is then fetched by offset. ``packed``
    returns the ids as little-endian 32-bit integers in a binary column instead of an array. A file
    with more than ``split_tokens`` tokens is split across tasks using its index.
    """
    files_df = read_table(spark, f"{path}/_manifest", MANIFEST_SCHEMA)
    files_df = files_df.withColumn(
        "n_splits", F.floor(F.col("n_tokens") / (split_tokens + 1)) + 1
    )
    files_df = files_df.withColumn(
        "split", F.explode(F.sequence(F.lit(0), F.col("n_splits") - 1))
    )
    files_df = files_df.repartition(max(files_df.count(), 1))
    executor_dir = get_executor_dir(spark, path)
    read_index = partial(_read_index_entries, executor_dir)
    fetch = partial(_fetch_records, executor_dir, packed)
    schema = f"doc_id long, record_no long, start long, ids {'binary' if packed else 'array<int>'}"
    if shuffle_seed is None:
        return files_df.mapInArrow(lambda batches: fetch(read_index(batches)), schema)
    index_df = materialize(files_df.mapInArrow(read_index, _INDEX_SCHEMA))
    shuffled_df = index_df.orderBy(
        F.xxhash64(F.lit(shuffle_seed), "record_no"), "record_no"
    )
    return shuffled_df.mapInArrow(fetch, schema)


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Frame each payload with its length and the checksums of the length and the payload."""

    def pack_checksums(messages: list[bytes]) -> list[bytes]:
        return [struct.pack("<I", checksum) for checksum in masked_crc32c(messages)]

    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    return list(
        map(
            b"".join,
            zip(lengths, pack_checksums(lengths), payloads, pack_checksums(payloads)),
        )
    )


def _write_records(
    df: DataFrame, path: str, to_ids: Callable, end_id: int | None, file_bytes: int
) -> DataFrame:
    spark = df.sparkSession
    if storage.list_dir(spark, path):
        raise OutputPathConflictError(
            f"Will not write records to {path}: it is not empty"
        )
    storage.make_dirs(spark, path)
    executor_dir = get_executor_dir(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _serialize_sequences(batch["doc_id"][rows], ids, end_id)
            for batch in batches
            for rows, ids in to_ids(batch["content"])
        )
        partition_id = TaskContext.get().partitionId()
        for file_idx, first_chunk in enumerate(chunks):
            name = f"part-{partition_id:07}-{file_idx:05}-{uuid.uuid4().hex}"
            yield _write_file(
                executor_dir, name, chain([first_chunk], chunks), file_bytes
            )

    # The content hash lets the range partitioner split rows that share a doc_id.
    sort_keys = [F.col("doc_id"), F.xxhash64("content")]
    sorted_df = df.withColumn(
        "doc_id", F.col("doc_id").cast("long")
    ).repartitionByRange(*sort_keys)
    sorted_df = sorted_df.sortWithinPartitions(*sort_keys)
    files = sorted(sorted_df.mapInArrow(write_partition, _FILE_STATS_SCHEMA).collect())
    first_records = accumulate((file.n_records for file in files), initial=0)
    first_tokens = accumulate((file.n_tokens for file in files), initial=0)
    manifest = [
        (*file, *offsets) for file, *offsets in zip(files, first_records, first_tokens)
    ]
    return write_table(
        create_local_table(spark, manifest, MANIFEST_SCHEMA), f"{path}/_manifest"
    )


def _serialize_sequences(
    doc_ids: pa.Array, id_lists: pa.Array, end_id: int | None
) -> tuple[list[bytes], np.ndarray]:
    """Serialize token sequences and return their frames and token counts."""
    offsets, ids = arrays.unpack_lists(id_lists)
    ids = ids.to_numpy()
    if end_id is not None:
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
    if ids.min(initial=0) < 0:
        raise ValueError("A token id cannot be negative")
    payloads = []
    for doc_id, (start, end) in zip(doc_ids.to_pylist(), pairwise(offsets.tolist())):
        width = 2 if ids[start:end].max(initial=0) < 1 << 16 else 4
        header = struct.pack(
            _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, width
        )
        payloads.append(header + ids[start:end].astype(f"<u{width}").tobytes())
    return frame_records(payloads), np.diff(offsets)


def _write_file(
    place: ExecutorDir, name: str, chunks: Iterator, file_bytes: int
) -> pa.RecordBatch:
    """Write chunks until the file reaches ``file_bytes``, write its index and return its stats."""
    file_system, root = place.connect()
    lengths, n_tokens = [], []
    with file_system.open_output_stream(f"{root}/{name}.records") as stream:
        for frames, counts in chunks:
            stream.write(b"".join(frames))
            lengths.append(np.fromiter(map(len, frames), np.int64))
            n_tokens.append(counts)
            if stream.tell() >= file_bytes:
                break
    lengths = np.concatenate(lengths)
    n_tokens = np.concatenate(n_tokens)
    index = np.column_stack(
        [arrays.lengths_to_offsets(lengths)[:-1], lengths, n_tokens]
    )
    with file_system.open_output_stream(f"{root}/{name}.index") as stream:
        stream.write(index.astype("<i8").tobytes())
    return pa.record_batch(
        [[name], [len(index)], [n_tokens.sum()]], names=_FILE_STATS_SCHEMA.names
    )


def _read_index_entries(
    place: ExecutorDir, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = place.connect()
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        with file_system.open_input_stream(f"{root}/{file['file']}.index") as stream:
            index_bytes = stream.read()
        if len(index_bytes) != 24 * file["n_records"]:
            raise CorruptRecordError(f"The index of {file['file']} is incomplete")
        offsets, lengths, n_tokens = np.frombuffer(index_bytes, "<i8").reshape(-1, 3).T
        entries = {
            "file": pa.repeat(file["file"], len(offsets)),
            "offset": offsets,
            "length": lengths,
            "record_no": file["first_record"] + np.arange(len(offsets)),
            "start": file["first_token"] + arrays.lengths_to_offsets(n_tokens)[:-1],
        }
        split_ids = offsets * file["n_splits"] // lengths.sum()
        yield pa.record_batch(entries).filter(split_ids == file["split"])


def _fetch_records(
    place: ExecutorDir, packed: bool, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = place.connect()
    for batch in entries:
        for rows in arrays.iter_slices(
            arrays.lengths_to_offsets(batch["length"].to_numpy())
        ):
            chunk = batch[rows]
            frames = _read_frames(file_system, root, chunk)
            payloads = [frame[_PAYLOAD_SLICE] for frame in frames]
            for row, (frame, expected_frame) in enumerate(
                zip(frames, frame_records(payloads))
            ):
                if frame != expected_frame:
                    file = chunk["file"][row]
                    offset = chunk["offset"][row]
                    raise CorruptRecordError(
                        f"The record at byte {offset} of {file} is damaged"
                    )
            doc_ids, ids = zip(*map(_deserialize_payload, payloads))
            ids_column = (
                pa.array(map(bytes, ids))
                if packed
                else pa.array(ids, pa.list_(pa.int32()))
            )
            columns = [
                pa.array(doc_ids, pa.int64()),
                chunk["record_no"],
                chunk["start"],
                ids_column,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "record_no", "start", "ids"]
            )


def _read_frames(
    file_system: FileSystem, root: str, entries: pa.RecordBatch
) -> list[bytes]:
    """Read frames in entry order, opening each file once and coalescing adjacent reads."""
    files = entries["file"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    ends = offsets + entries["length"].to_numpy()
    frames = [b""] * len(offsets)
    for file_idx, name in enumerate(files.dictionary.to_pylist()):
        rows = np.flatnonzero(files.indices.to_numpy() == file_idx)
        with file_system.open_input_file(f"{root}/{name}.records") as file:
            for run in np.split(
                rows, np.flatnonzero(offsets[rows[1:]] != ends[rows[:-1]]) + 1
            ):
                base = offsets[run[0]]
                data = file.read_at(ends[run[-1]] - base, base)
                for row in run:
                    frames[row] = data[offsets[row] - base : ends[row] - base]
    return frames


def _deserialize_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload[struct.calcsize(_PAYLOAD_HEADER_FORMAT) :], f"<u{width}"
    )
    return doc_id if has_id else None, ids.astype("<i4")
