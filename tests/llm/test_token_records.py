"""Tests for lossless token record round trips, ordered or shuffled, and corruption detection."""

import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barloom.errors import OutputPathConflictError
from barloom.llm import corpus, queries
from barloom.llm.checksums import crc32c
from barloom.llm.text_encoder import TextEncoder
from barloom.llm.token_records import (
    read_token_records,
    write_token_records,
    write_tokenized,
)
from barloom.llm.vocabulary import get_vocabulary_path
from tests.builders import collect_sorted_tuples
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_df,
    with_conflicting_columns,
)

SEQUENCES_SCHEMA = "doc_id long, ids array<int>"


def bitwise_crc32c(message: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in message:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ 0x82F63B78 * (state & 1)
    return state ^ 0xFFFFFFFF


def compute_masked_crc(message: bytes) -> bytes:
    crc = bitwise_crc32c(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def encode_with_reference_tokenizer(file_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(file_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_crc32c_matches_reference_across_message_lengths():
    assert crc32c([b"123456789", bytes(32)]).tolist() == [0xE3069283, 0x8A9136AA]
    messages = [
        random.Random(n).randbytes(n) for n in [*range(70), 1020, 1021, 20_000, 0]
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_file_layout_matches_format_spec(spark, tmp_path):
    write_token_records(
        make_df(spark, [(7, [1, 515])], SEQUENCES_SCHEMA), str(tmp_path), end_id=2
    )
    payload = struct.pack("<qBB3H", 7, 1, 2, 1, 515, 2)
    length = struct.pack("<Q", len(payload))
    [records_file], [index_file] = tmp_path.glob("*.records"), tmp_path.glob("*.index")
    assert records_file.read_bytes() == length + compute_masked_crc(
        length
    ) + payload + compute_masked_crc(payload)
    assert index_file.read_bytes() == struct.pack("<3q", 0, 32, 3)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    long_sequence = list(range(700_000))
    rows = [
        (5, [1, 2]),
        (None, [9]),
        (-3, None),
        (5, [1, 2]),
        (2, [70_000, None, 0]),
        (8, long_sequence),
    ]
    sequences_df = with_conflicting_columns(
        make_df(spark, rows, SEQUENCES_SCHEMA), "content start"
    )
    write_token_records(sequences_df, str(tmp_path))
    records_df = read_token_records(spark, str(tmp_path))
    assert collect_sorted_tuples(records_df, "record_no", "doc_id", "start", "ids") == [
        (0, None, 0, [9]),
        (1, -3, 1, []),
        (2, 2, 1, [70_000, 0]),
        (3, 5, 3, [1, 2]),
        (4, 5, 5, [1, 2]),
        (5, 8, 7, long_sequence),
    ]


def test_shuffled_multi_file_read_is_deterministic_permutation(
    spark, tmp_path, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(n, [n] * (n % 7)) for n in range(300)]
    reversed_df = make_df(spark, rows[::-1], SEQUENCES_SCHEMA)
    assert write_token_records(reversed_df, str(tmp_path), file_bytes=500).count() > 8
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "part-0000000-00000-lost.records").write_bytes(b"half a rec")

    def read_shuffled(seed: int) -> list:
        records = read_token_records(spark, str(tmp_path), seed).collect()
        assert all(record.doc_id == record.record_no for record in records)
        return [(record.doc_id, record.ids) for record in records]

    shuffled = read_shuffled(1)
    assert sorted(shuffled) == rows and rows != shuffled == read_shuffled(
        1
    ) != read_shuffled(2)


def test_large_file_is_split_across_tasks_and_each_record_read_once(spark, tmp_path):
    rows = [(n, [n] * (2000 if n == 40 else n % 7)) for n in range(100)]
    assert (
        write_token_records(
            make_df(spark, rows, SEQUENCES_SCHEMA), str(tmp_path)
        ).count()
        == 1
    )
    expected = collect_sorted_tuples(read_token_records(spark, str(tmp_path)))
    split_df = read_token_records(spark, str(tmp_path), split_tokens=400)
    actual = collect_sorted_tuples(split_df.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == expected and len(
        {row[-1] for row in actual}
    ) > 2
    assert (
        collect_sorted_tuples(
            read_token_records(spark, str(tmp_path), 1, split_tokens=400)
        )
        == expected
    )


def test_read_raises_on_corrupted_record(spark, tmp_path):
    write_token_records(
        make_df(spark, [(1, [5] * 20)], SEQUENCES_SCHEMA), str(tmp_path)
    )
    [records_file] = tmp_path.glob("*.records")
    # Deliberately corrupt the record by flipping one bit.
    records_file.write_bytes(records_file.read_bytes().replace(b"\5\0\5", b"\5\0\4", 1))
    with pytest.raises(PythonException, match="is damaged"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_dataset_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_records(make_df(spark, [], SEQUENCES_SCHEMA), str(tmp_path))
    assert read_token_records(spark, str(tmp_path)).isEmpty()
    with pytest.raises(OutputPathConflictError):
        write_token_records(make_df(spark, [], SEQUENCES_SCHEMA), str(tmp_path))


@pytest.mark.parametrize("file_name", [corpus.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_write_tokenized_matches_reference_tokenizer(spark, tmp_path, file_name):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000)]
    write_tokenized(
        make_documents_df(spark, texts), str(tmp_path), get_vocabulary_path(file_name)
    )
    actual = collect_sorted_tuples(
        read_token_records(spark, str(tmp_path)), "doc_id", "ids"
    )
    assert actual == list(enumerate(encode_with_reference_tokenizer(file_name, texts)))


def test_per_word_encoding_matches_reference_tokenizer():
    path = get_vocabulary_path(corpus.WORD_TOKENIZER_FILE)
    encoder = TextEncoder(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)
    edge_case_fragments = [
        *" \t\x0b\x1c\x85'sA1.=_ΣİŉßJe\u0301\u030c\u0338",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @settings(deadline=None, max_examples=1000)
    @given(st.text() | st.lists(st.sampled_from(edge_case_fragments)).map("".join))
    def assert_matches_reference(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array(["", text])).to_pylist() == [[], expected]

    assert_matches_reference()
    assert encoder.encodes_by_word


def test_token_records_query_matches_reference_tokenizer(spark, small_dir):
    documents = samples.read_stored_rows(small_dir, "documents")
    encoded = encode_with_reference_tokenizer(
        corpus.WORD_TOKENIZER_FILE, [row["text"] for row in documents]
    )
    expected, start = [], 0
    for row, ids in zip(documents, encoded):
        ids_with_eos = np.array([*ids, 2], "<u4")
        expected.append(
            (row["doc_id"], start, len(ids_with_eos), zlib.crc32(ids_with_eos))
        )
        start += len(ids_with_eos)
    assert collect_sorted_tuples(queries.token_records(spark, small_dir)) == expected
