"""Tests for normalizing, deduplicating, filtering and sorting bars."""

from barloom.operators import selection
from barloom.operators.bars import clean_bars, normalize_bars
from barloom.schemas import BAR_STORE_SCHEMA, DOUBLE, TIMESTAMP, build_schema
from barloom.sources.tables import create_local_table
from tests.builders import (
    NAN,
    to_store_rows,
    make_bars_df,
    make_bars,
    day,
    instant,
    collect_sorted_tuples,
)


def test_normalize_bars_adds_symbol_and_conforms_to_store_schema(spark):
    numeric_fields = dict.fromkeys(
        ("Volume", "Close", "High", "Low", "Open", "Dividends"), DOUBLE
    )
    row = (instant("2024-01-05 05:00"), 500.0, NAN, 3.0, 1.0, 2.0, 0.0)
    raw_df = create_local_table(
        spark, [row], build_schema(Datetime=TIMESTAMP, **numeric_fields)
    )
    bars_df = normalize_bars(raw_df, symbol="AAA", names={"Datetime": "date"})
    assert bars_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BAR_STORE_SCHEMA
    ]
    assert collect_sorted_tuples(bars_df) == [(row[0], "AAA", 2.0, 3.0, 1.0, None, 500)]


def test_clean_bars_deduplicates_without_merging_rows_and_is_idempotent(spark):
    date = day("2024-01-05")
    expected_bar = ("AAA", date, 1.0, None, 1.0, 2.0, 900)
    duplicates = [
        ("AAA", date, 9.0, 9.0, 9.0, 9.0, 899),
        ("AAA", date, 9.0, 9.0, 9.0, NAN, 900),
    ]
    raw_df = create_local_table(
        spark,
        to_store_rows([expected_bar], 0) + to_store_rows(duplicates, 23),
        BAR_STORE_SCHEMA,
    )
    assert (
        collect_sorted_tuples(clean_bars(raw_df))
        == collect_sorted_tuples(clean_bars(clean_bars(raw_df)))
        == [expected_bar]
    )


def test_filter_period_is_half_open_on_dates_and_timestamps(spark):
    bars = make_bars("AAA", [1.0, 2.0, 3.0], start="2024-01-02")
    for bars_df in (
        make_bars_df(spark, bars),
        create_local_table(spark, to_store_rows(bars, 0), BAR_STORE_SCHEMA),
    ):
        filtered_df = selection.filter_period(
            bars_df, day("2024-01-03"), day("2024-01-04")
        )
        assert collect_sorted_tuples(filtered_df, "close") == [(2.0,)]


def test_filter_universe_accepts_list_or_dataframe(spark):
    bars_df = make_bars_df(spark, make_bars("AAA", [1.0]) + make_bars("aaa", [2.0]))
    duplicate_symbols_df = make_bars_df(spark, make_bars("AAA", [5.0, 6.0]))
    for universe in (["AAA", "AAA"], duplicate_symbols_df):
        assert collect_sorted_tuples(
            selection.filter_universe(bars_df, universe), "close"
        ) == [(1.0,)]


def test_select_features_drop_null_rows_and_sort_panel(spark):
    bars_df = make_bars_df(
        spark, make_bars("B", [1.0, None]) + make_bars("A", [3.0, 4.0])[::-1]
    )
    assert selection.select_features(bars_df).columns == bars_df.columns
    closes_df = selection.drop_null_rows(selection.select_features(bars_df, ["close"]))
    assert [row.close for row in selection.sort_panel(closes_df).collect()] == [
        3.0,
        4.0,
        1.0,
    ]
    assert selection.drop_null_rows(bars_df, ["volume"]).count() == 4
