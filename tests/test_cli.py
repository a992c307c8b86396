"""Tests for the command-line interface."""

from barloom import cli
from barloom.queries import inputs
from tests.builders import day


def test_job_writes_and_prints_output_tables(
    spark, setting, small_dir, tmp_path, capsys
):
    setting("spark.sql.session.timeZone", "UTC")
    store_path = inputs.path(small_dir, "bar_store")
    assert (
        cli.main(
            [
                "build-panel",
                "--store",
                store_path,
                "--output",
                str(tmp_path),
                "--show",
                "1",
            ]
        )
        == 0
    )
    assert "macd_hist_slope" in capsys.readouterr().out
    assert not spark.read.parquet(f"{tmp_path}/panel").isEmpty()


def test_missing_input_exits_with_error_message(spark, setting, tmp_path, capsys):
    setting("spark.sql.session.timeZone", "UTC")
    args = [
        "--name",
        "clean_bars",
        "--data-dir",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main(["query", *args]) == 2
    assert "Input not found" in capsys.readouterr().err
