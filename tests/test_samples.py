"""Tests for sequence windows, train/test splits and walk-forward folds."""

import pytest

from barloom.operators import samples
from barloom.operators.metrics import summarize_metrics, regression_metrics
from barloom.operators.samples import WindowLayout
from barloom.schemas import DOUBLE, SYMBOLS_SCHEMA, build_schema
from barloom.sources.tables import create_local_table
from tests.builders import (
    make_bars_df,
    make_bars,
    make_random_walk,
    collect_sorted_tuples,
)


def test_make_sequences_supports_custom_features_look_back_and_horizon(spark):
    bars = make_bars("AAA", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [10, 20, 30, 40, 50, 60])
    dates = [bar[1] for bar in bars]
    layout = WindowLayout(("volume", "high"), target="high", look_back=2)
    bars_df = make_bars_df(spark, bars + make_bars("SHORT", [1.0] * 4))
    assert collect_sorted_tuples(
        samples.make_sequences(bars_df, layout, horizon=3)
    ) == [
        ("AAA", dates[4], dates[0], dates[1], [[10, 2], [20, 3]], [4, 5, 6]),
        ("AAA", dates[5], dates[1], dates[2], [[20, 3], [30, 4]], [5, 6, 7]),
    ]


@pytest.mark.parametrize(
    ("validation", "expected"),
    [(0.0, {"train": 32, "test": 8}), (0.1, {"train": 28, "validation": 4, "test": 8})],
)
def test_split_by_ratio_row_counts(spark, validation, expected):
    split_df = samples.split_by_ratio(
        make_bars_df(spark, make_random_walk("AAA", 100)), 60, validation=validation
    )
    assert (
        dict(collect_sorted_tuples(split_df.groupBy("split").count()))
        == {"lead_in": 60} | expected
    )


def test_walk_forward_folds_include_partial_last_fold(spark):
    bars = make_random_walk("AAA", 20)
    split_df = samples.split_by_sample_date(
        make_bars_df(spark, bars), look_back=2, test_start=bars[12][1]
    )
    folds_df = samples.walk_forward_folds(split_df, retrain_step=3)
    assert collect_sorted_tuples(folds_df, "fold", "n_train", "n_test") == [
        (0, 10, 3),
        (1, 13, 3),
        (2, 16, 2),
    ]


def test_input_names_are_ordered_by_time_step_then_feature(spark):
    names = [
        name
        for _, name in collect_sorted_tuples(
            samples.build_input_names(spark), "position", "feature"
        )
    ]
    assert (len(names), names[0], names[-2:]) == (
        300,
        "open_t-59",
        ["close_t-0", "volume_t-0"],
    )


def test_window_layout_rejects_target_not_in_features():
    with pytest.raises(ValueError, match="one of the features"):
        WindowLayout(("open",), target="close")


def test_r2_penalizes_bias_and_handles_constant_actuals(spark):
    rows = [("BIAS", value, value + 10) for value in (1.0, 2.0, 3.0)]
    rows += [("EXACT", 0.1, 0.1)] * 3 + [("OFF", 1.0, 3.0)] * 3
    schema = build_schema(SYMBOLS_SCHEMA, actual=DOUBLE, predicted=DOUBLE)
    metrics_df = regression_metrics(create_local_table(spark, rows, schema))
    assert collect_sorted_tuples(metrics_df) == [
        ("BIAS", 3, 100, 10, 10, pytest.approx(-149)),
        ("EXACT", 3, 0, 0, 0, 1),
        ("OFF", 3, 4, 2, 2, 0),
    ]
    assert summarize_metrics(metrics_df).first().rmse == 4
