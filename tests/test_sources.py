"""Tests for table I/O, file I/O and shared storage. All file contents, valid or corrupt, are synthetic."""

import gzip
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from barloom.errors import MissingInputError, OutputPathConflictError, SchemaError
from barloom.plans.ingest import load_bar_files
from barloom.plans.publish import export_by_symbol
from barloom.plans.scoring import compare_saliency
from barloom.schemas import (
    BAR_STORE_SCHEMA,
    DAILY_BARS_SCHEMA,
    DOUBLE,
    FILE_ARCHIVE_SCHEMA,
    LONG,
    SYMBOLS_SCHEMA,
    build_schema,
)
from barloom.sources import storage, task_files
from barloom.sources.tables import (
    create_local_table,
    read_validated_table,
    read_csv,
    read_table,
    write_table,
)
from barloom.sources.text_files import read_lines, unpack_files
from barloom.sources.universe import read_universe
from tests.builders import (
    INF,
    to_store_rows,
    make_bars,
    day,
    instant,
    stop,
    collect_sorted_tuples,
    write_parquet_rows,
)
from tests.comparison import assert_same_rows
from tests.odd_market import EDGE_CASE_SYMBOLS

COUNTS_SCHEMA = build_schema(SYMBOLS_SCHEMA, n=LONG)


@pytest.mark.parametrize("name", ["bars.csv", "bars"])
def test_round_trip_preserves_precision_nulls_and_timestamps(spark, tmp_path, name):
    timestamp = instant("2021-11-07 08:30:00.000001")
    rows = [
        (timestamp, symbol, 0.1 + 0.2, 5e-324, None, -1e308, 2**63 - 1)
        for symbol in EDGE_CASE_SYMBOLS
    ]
    df = create_local_table(spark, [*rows, (None,) * 7], BAR_STORE_SCHEMA)
    assert_same_rows(write_table(df, f"{tmp_path}/{name}"), df, tolerance=0)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    csv_path = tmp_path / "bars.csv"
    header = "Volume,Date,Note,Close,Low,High,Open,SYMBOL\n"
    csv_path.write_text(
        f'{header}500.0,2024-01-05,"a, b",4,1,5,2,AAA\n,2024-01-05 21:00:00-05:00,,,,,,BBB\n'
    )
    assert collect_sorted_tuples(
        read_table(spark, str(csv_path), DAILY_BARS_SCHEMA)
    ) == [
        ("AAA", day("2024-01-05"), 2, 5, 1, 4, 500),
        ("BBB", day("2024-01-06"), *[None] * 5),
    ]
    csv_path.write_text(f"{header}0.5,2024-01-05,,4,1,5,2,AAA\n")
    with pytest.raises(PySparkException, match="unreadable volume: 0.5"):
        read_table(spark, str(csv_path), DAILY_BARS_SCHEMA).collect()


def test_read_csv_ignores_unnamed_columns(spark, tmp_path):
    (tmp_path / "counts.csv").write_text(",Symbol,N,\n0,7,1,\n")
    for multi_line in (False, True):
        df = read_csv(spark, f"{tmp_path}/counts.csv", COUNTS_SCHEMA, multi_line)
        assert df.count() == 1 and collect_sorted_tuples(df) == [("7", 1)]


def test_reads_gzipped_csv_with_bom_and_non_finite_values(spark, tmp_path):
    table_dir = tmp_path / "a b.csv"
    schema = build_schema(SYMBOLS_SCHEMA, close=DOUBLE)
    table_dir.mkdir()
    (table_dir / "a.csv").touch()
    text = (
        '\N{BYTE ORDER MARK}Symbol,"Close"\r\nA,-inf\r\nB, 1e2\r\nC,Infinity\r\nD,\r\n'
    )
    (table_dir / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    expected = [("A", -INF), ("B", 100), ("C", INF), ("D", None)]
    assert collect_sorted_tuples(read_table(spark, str(table_dir), schema)) == expected
    (table_dir / "c.csv").write_text("symbol,close\nE,dear\n")
    with pytest.raises(Py4JJavaError, match="dear"):
        read_table(spark, str(table_dir), schema).collect()


def test_csv_part_files_require_matching_headers(spark, tmp_path):
    table_dir = tmp_path / "counts.csv"
    table_dir.mkdir()
    for name in ("first.csv", "second.csv"):
        (table_dir / name).write_text("Symbol,N\n7,1\n")
    assert read_table(spark, str(table_dir), COUNTS_SCHEMA).count() == 2
    (table_dir / "third.csv").write_text("N,Symbol\n1,7\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_table(spark, str(table_dir), COUNTS_SCHEMA).collect()


def test_missing_tables_and_schema_mismatches_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "members.csv").write_text("Symbol,Name\nAAA,A\n")
    (tmp_path / "top.csv").write_text("list_rank,index_weight,ticker\n1,2%,AAA\n")
    with pytest.raises(MissingInputError, match="absent.csv"):
        read_universe(spark, f"{tmp_path}/absent.csv", f"{tmp_path}/top.csv")
    with pytest.raises(SchemaError, match="top.csv has no column named symbol"):
        read_universe(spark, f"{tmp_path}/members.csv", f"{tmp_path}/top.csv")
    daily_bars_path = write_parquet_rows(
        tmp_path / "days.parquet", make_bars("AAA", [1.0]), DAILY_BARS_SCHEMA
    )
    with pytest.raises(SchemaError, match="date timestamp"):
        read_validated_table(spark, daily_bars_path, BAR_STORE_SCHEMA)


def test_write_table_does_not_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for output_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(OutputPathConflictError, match="notes.txt"):
            write_table(
                create_local_table(spark, [("A", 1)], COUNTS_SCHEMA), str(output_path)
            )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_lines_preserves_lines_when_splitting_large_files(
    spark, tmp_path, setting
):
    content = "head\r\n" + "".join(
        f"{line_no}\r\n" if line_no % 7 else "\n" for line_no in range(1, 600)
    )
    (tmp_path / "large.csv").write_bytes(content.encode())
    (tmp_path / "small.csv").write_text("top\none")
    unsplit_rows = collect_sorted_tuples(read_lines(spark, str(tmp_path), "*.csv"))
    assert unsplit_rows[-2:] == [
        ("large.csv", "head", 599, "599"),
        ("small.csv", "top", 1, "one"),
    ]
    setting("spark.sql.files.maxPartitionBytes", 300)
    assert (
        collect_sorted_tuples(
            read_lines(spark, str(tmp_path), "*.csv", whole_file_bytes=100)
        )
        == unsplit_rows
    )


def test_bom_and_line_ending_handling_is_independent_of_file_size(
    spark, tmp_path, setting
):
    last_line_by_ending = {
        "": "z",
        "\n": "z",
        "\r\n": "z",
        "\r": "z\r",
        "\r\r\n": "z\r",
        "\n\n": "z",
    }
    cases = dict(
        enumerate(product(["", "\N{BYTE ORDER MARK}"], last_line_by_ending), start=10)
    )
    for case_id, (bom, ending) in cases.items():
        (tmp_path / f"{case_id}.csv").write_bytes(
            f"{bom}head\r\nfirst line\r\nz{ending}".encode()
        )
    expected = [
        (f"{case_id}.csv", "head", line_no, line)
        for case_id, (_, ending) in cases.items()
        for line_no, line in ((1, "first line"), (2, last_line_by_ending[ending]))
    ]
    setting("spark.sql.files.maxPartitionBytes", 12)
    for size_threshold in (1000, 0):
        assert (
            collect_sorted_tuples(
                read_lines(
                    spark, str(tmp_path), "*.csv", whole_file_bytes=size_threshold
                )
            )
            == expected
        )


def test_executors_use_session_s3_credentials(spark, monkeypatch):
    # These are dummy credentials.
    session = spark.newSession()
    session.conf.set("fs.s3a.access.key", "general")
    session.conf.set("fs.s3a.bucket.prices.access.key", "of the bucket")
    session.conf.set("fs.s3a.secret.key", "hush")
    monkeypatch.setattr(task_files.fs, "S3FileSystem", dict)
    executor_dir = task_files.get_executor_dir(session, "s3a://prices/daily bars")
    credentials = {"access_key": "of the bucket", "secret_key": "hush"}
    assert executor_dir.connect() == (
        credentials,
        "prices/daily bars",
    ) and "hush" not in repr(executor_dir)


def test_compare_saliency_pivots_by_model_type(spark, tmp_path):
    line_by_dir = {
        "lstm_set_1": "1,4",
        "lstm_set_2": "3,4",
        "c.n.n_set_1": "8,",
        "Overall_set_1": "2,5",
    }
    for model_dir, line in line_by_dir.items():
        (tmp_path / "in" / model_dir).mkdir(parents=True)
        (tmp_path / "in" / model_dir / "saliency_A.csv").write_text(
            f"open,close\n{line}\n"
        )
    summary_df = compare_saliency(spark, f"{tmp_path}/in", f"{tmp_path}/out")["summary"]
    assert collect_sorted_tuples(
        summary_df.filter("model_type = 'lstm'"), "open", "close"
    ) == [(1, 4), (3, 4)]
    pivoted_df = spark.read.csv(
        f"{tmp_path}/out/side_by_side.csv", header=True, inferSchema=True
    )
    assert pivoted_df.columns == [
        "feature_rank",
        "feature",
        "overall",
        "Overall_",
        "c_n_n",
        "lstm",
    ]
    assert collect_sorted_tuples(pivoted_df) == [
        (1, "close", 4.5, 5, None, 4),
        (2, "open", 4, 2, 8, 2),
    ]


def test_unpack_files_prevents_path_traversal(spark, tmp_path):
    paths = sorted(["../up.csv", f"{tmp_path}/absolute.csv", "a/../../b.csv"])
    archive_df = create_local_table(
        spark, [(path, "head\nline") for path in paths], FILE_ARCHIVE_SCHEMA
    )
    assert unpack_files(archive_df, f"{tmp_path}/inside") == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["inside"]
    assert collect_sorted_tuples(
        read_lines(spark, f"{tmp_path}/inside", "*.csv"), "file_path"
    ) == list(zip(paths))


def test_load_bar_files_quarantines_malformed_lines_with_reason(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        "2024-01-05,AAA,1,2",
        "2024-01-05,AAA",
        "2024-01-05,,1,2",
        "soon,AAA,1,2",
        "2024-01-05,AAA,#REF!,2",
        "2024-01-05,AAA,1,2.5",
    ]
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join(["date,symbol,close,volume", *lines])
    )
    for _ in range(2):
        tables = load_bar_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    reasons = [
        "wrong_field_count",
        "empty_symbol",
        "unreadable_date",
        "unreadable_close",
        "unreadable_volume",
    ]
    assert collect_sorted_tuples(tables["quarantine"]) == list(
        zip(["a.csv"] * 5, range(2, 7), reasons, lines[1:])
    )
    assert tables["bars"].count() == 1
    with pytest.raises(MissingInputError):
        load_bar_files(spark, f"{tmp_path}/absent", f"{tmp_path}/out")


def test_export_writes_one_sorted_file_per_symbol_and_removes_stale_partitions(
    spark, tmp_path
):
    for symbols in (["OLD", "AAA"], ["AAA", "BRK-B"]):
        rows = [
            row
            for symbol in symbols
            for row in to_store_rows(make_bars(symbol, [1.0, None]))[::-1]
        ]
        export_by_symbol(
            spark,
            write_parquet_rows(tmp_path / "store.parquet", rows, BAR_STORE_SCHEMA),
            f"{tmp_path}/out",
        )
    files = sorted((tmp_path / "out").rglob("*.csv"))
    assert [file.parent.name for file in files] == ["symbol=AAA", "symbol=BRK-B"]
    assert files[0].read_text().splitlines() == [
        "date,open,high,low,close,volume",
        "2020-01-01,1.0,2.0,0.0,1.0,100",
        "2020-01-02,,,,,100",
    ]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert storage.get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
