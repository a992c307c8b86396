"""Tests for WARC round trips and lazy payload decoding. All pages are synthetic."""

import datetime as dt
import gzip
import io
import random

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.errors import OutputPathConflictError
from barloom.llm import queries, warc_format
from barloom.llm.warc_format import MalformedArchiveError, gzip_member, serialize_record
from barloom.llm.warc_sink import ArchiveConfig, write_warc
from barloom.llm.warc_source import WarcReader, read_warc
from barloom.sources.task_files import ExecutorDir
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_same_rows
from tests.llm.samples import LONG_TEXT, run_sql, make_df, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.UTC)

WARC_ENCODERS = {
    "plain": b"".join,
    "with skip lengths": lambda records: b"".join(
        gzip_member(record, 6) for record in records
    ),
    "member by member": lambda records: b"".join(map(gzip.compress, records)),
    "as one member": lambda records: gzip.compress(b"".join(records)),
}


def read_rows(directory, schema: str, *filters) -> list[tuple]:
    reader = WarcReader(
        ExecutorDir(directory.as_uri()), StructType.fromDDL(schema), 1 << 20
    )
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("packing", WARC_ENCODERS)
def test_records_can_be_skipped_in_every_encoding(packing):
    blocks = [
        b"",
        b"WARC/1.1\r\n\r\n",
        random.Random(0).randbytes(50_000),
        b"x" * 9000,
        b"end",
    ]
    archive = WARC_ENCODERS[packing](
        [serialize_record({"No": n}, block) for n, block in enumerate(blocks)]
    )
    for selected in ({0, 1, 2, 3, 4}, {1, 4}, {3}, set()):
        records = warc_format.read_records(io.BytesIO(archive))
        actual = [
            r.read_block() if int(r.headers["no"]) in selected else None
            for r in records
        ]
        assert actual == [
            block if n in selected else None for n, block in enumerate(blocks)
        ]
    with pytest.raises(MalformedArchiveError):
        list(warc_format.read_records(io.BytesIO(archive[: len(archive) // 2])))


def test_parse_http_response_decodes_chunked_body():
    header = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc_format.parse_http_response(
        header + b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    ) == (404, b"abc")
    assert warc_format.parse_http_response(header + b"already joined") == (
        404,
        b"already joined",
    )


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    valid = gzip_member(serialize_record({"WARC-Type": "resource"}, b"wanted"), 6)
    corrupt = gzip_member(
        serialize_record({"WARC-Type": "request"}, LONG_TEXT[:99_999].encode()), 6
    )
    # Deliberately corrupt the payload, well past the headers.
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt[:9000] + b"\xff" * 999 + corrupt[9999:] + valid
    )
    resource_filter = datasource.EqualTo(("record_type",), "resource")
    schema = "record_type string, payload binary"
    assert read_rows(tmp_path, schema, resource_filter) == [("resource", b"wanted")]
    assert read_rows(tmp_path, "record_type string") == [("request",), ("resource",)]
    with pytest.raises(MalformedArchiveError, match="a.warc.gz"):
        read_rows(tmp_path, schema)


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (datasource.GreaterThan(("no",), 2), [10]),
        (datasource.Not(datasource.EqualTo(("no",), 2)), [10]),
        (datasource.Not(datasource.EqualNullSafe(("no",), 2)), [10, None]),
        (datasource.Not(datasource.In(("no",), (2, None))), []),
        (datasource.IsNull(("no",)), [None]),
        (datasource.StringEndsWith(("target_uri",), "/10"), [10]),
    ],
)
def test_pushed_filters_follow_sql_semantics(spark, tmp_path, condition, expected):
    records = [
        serialize_record({"No": n, "WARC-Target-URI": f"x:/{n}"}, b"")
        for n in (2, 10, "many")
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    assert [
        no for no, _ in read_rows(tmp_path, "no long, target_uri string", condition)
    ] == expected


def test_partitions_pack_files_by_size_and_skip_hidden_files(spark, tmp_path):
    sizes = {
        "a.warc": 90,
        "b.warc.gz": 40,
        "c.warc": 30,
        "d.warc": 30,
        ".e.warc": 5,
        "f.txt": 5,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        ExecutorDir(tmp_path.as_uri()), StructType.fromDDL("offset long"), 80
    )
    file_groups = [
        [split.path.rpartition("/")[2] for split in part.value]
        for part in reader.partitions()
    ]
    assert file_groups == [["a.warc"], ["b.warc.gz", "c.warc"], ["d.warc"]]
    assert reader.pushFilters([datasource.IsNull(("offset",))])


@pytest.mark.parametrize("gzip_level", [0, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, gzip_level):
    rows = [
        (1, "x:/a\r\nWARC-Type: forged", "<p>é\r\n\r\n</p>"),
        (3, None, "<p>é\r\n\r\n</p>"),
        (None, "x:/b", "<p>é\r\n\r\n</p>"),
        (4, "x:/c", None),
        (5, "x:/c", ""),
        (6, "x:/d", LONG_TEXT),
        (6, "x:/d", LONG_TEXT),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "payload digest salt page"
    ).coalesce(2)
    config = ArchiveConfig(min_revisit_bytes=1, gzip_level=gzip_level, file_bytes=600)
    assert write_warc(pages_df, str(tmp_path), NOON, config) == 7
    schema = (
        "page_id long, record_type string, refers_to_page_id long, target_uri string, "
        "payload binary, record_id string, refers_to string"
    )
    actual = collect_sorted_tuples(read_warc(spark, str(tmp_path), schema))
    assert [row[:5] for row in actual] == [
        (None, "revisit", 3, "x:/b", b""),
        (1, "revisit", 3, "x:/a%0D%0AWARC-Type: forged", b""),
        (3, "response", None, "about:blank", rows[0][2].encode()),
        (4, "response", None, "x:/c", b""),
        (5, "response", None, "x:/c", b""),
        *[(6, "response", None, "x:/d", LONG_TEXT.encode())] * 2,
    ]
    assert actual[0][6] == actual[1][6] == actual[2][5]
    for file in tmp_path.glob("*.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize("gzip_level", [0, 3])
def test_large_archive_with_nested_records_is_split_across_tasks(
    spark, tmp_path, gzip_level
):
    nested_record = serialize_record({"Page-ID": -1}, b"inner").decode()
    rows = [
        (n, "x:/", LONG_TEXT[:150_000] if n == 77 else f"{n}\r\n{nested_record}")
        for n in range(200)
    ]
    config = ArchiveConfig(gzip_level=gzip_level, split_bytes=2000)
    write_warc(
        make_df(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path), NOON, config
    )
    [index_path] = tmp_path.glob("*.borders")
    expected = [(page_id, html.encode()) for page_id, _, html in rows]

    def count_nonempty_partitions(path) -> int:
        records_df = read_warc(spark, str(path), "page_id long, payload binary")
        actual = collect_sorted_tuples(
            records_df.withColumn("task", F.spark_partition_id())
        )
        assert [row[:2] for row in actual] == expected
        return len({row[2] for row in actual})

    assert (
        count_nonempty_partitions(tmp_path)
        == count_nonempty_partitions(index_path.with_suffix(""))
        > 1
    )
    index_path.write_bytes(warc_format.serialize_split_index([0, 5, 70_000]))
    assert count_nonempty_partitions(tmp_path) == 1


def test_split_boundary_inside_record_raises():
    archive = io.BytesIO(
        serialize_record({}, b"first") + serialize_record({}, b"second")
    )
    for byte_range in ((0, 7), (7, None)):
        with pytest.raises(MalformedArchiveError):
            list(warc_format.read_records(archive, *byte_range))


def test_filters_are_pushed_down_and_do_not_leak_between_queries(
    spark, tmp_path, capsys
):
    rows = [(n, f"x:/{n}", "same" if n < 4 else f"page {n}") for n in range(6)]
    write_warc(make_df(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path), NOON)
    responses_df = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    responses_df.explain("formatted")
    assert "EqualTo(record_type,response)" in capsys.readouterr().out
    last_row = responses_df.filter("target_uri = 'x:/5'").first()
    assert (last_row.http_status, last_row.date) == (200, "2024-05-01T12:00:00Z")
    assert last_row.headers["page-id"] == "5"
    assert responses_df.count() == 3


def test_empty_input_writes_no_records_and_output_path_reuse_raises(spark, tmp_path):
    assert write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path), NOON) == 0
    assert read_warc(spark, str(tmp_path)).isEmpty()
    with pytest.raises(OutputPathConflictError):
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path), NOON)


def test_archived_pages_matches_reference_sql_with_skewed_payloads(spark, tmp_path):
    rows = [(n, "x:/", ["hot", f"page {n % 90}", None, ""][n % 4]) for n in range(400)]
    make_df(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_sql(str(tmp_path), "pages", queries.ARCHIVED_PAGES_SQL)
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
