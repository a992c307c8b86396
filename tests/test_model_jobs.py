"""Tests for training and backtest jobs: look-ahead bias, failure isolation, saved models and restarts."""

from dataclasses import replace

import numpy as np
import pytest
from barloom.operators import symbol_models
from barloom.operators.indicators import build_indicator_panel
from barloom.plans import scoring
from barloom.queries import inputs
from barloom.queries.catalog import QUERIES
from barloom.schemas import BAR_STORE_SCHEMA
from barloom.sources.tables import write_table
from tests.builders import (
    to_store_rows,
    make_bars_df,
    make_random_walk,
    stop,
    collect_sorted_tuples,
    write_parquet_rows,
)

BARS = [
    *make_random_walk("AAA", 190, "2020-06-01"),
    *make_random_walk("BBB", 150, "2020-07-15", seed=1),
    *make_random_walk("YOUNG", 20, "2021-02-01", seed=2),
]


def inject_outliers_from(bars: list, start_date) -> list:
    return [
        bar if bar[1] < start_date else (*bar[:2], 1e4, 2e4, 9e3, 1e4, 1)
        for bar in bars
    ]


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory) -> str:
    path = f"{tmp_path_factory.mktemp('built')}/panel"
    write_table(build_indicator_panel(make_bars_df(spark, BARS)), path)
    return path


@pytest.fixture
def store(tmp_path) -> str:
    return write_parquet_rows(
        tmp_path / "store.parquet", to_store_rows(BARS), BAR_STORE_SCHEMA
    )


@pytest.mark.parametrize(
    "name",
    [
        "walk_forward_ridge",
        "training_history",
        "saved_model_saliency",
        "hidden_activation_profile",
    ],
)
def test_queries_log_failed_models(spark, odd_dir, monkeypatch, caplog, name):
    monkeypatch.setattr(symbol_models, "predict_unscaled", lambda *_: 1 / 0)
    assert QUERIES[name](spark, odd_dir).isEmpty()
    assert "models failed, such as with ZeroDivisionError" in caplog.text


def test_scoring_reports_skip_reason_per_symbol(spark, odd_dir, tmp_path):
    paths = inputs.get_table_paths(odd_dir, "bar_store", "saved_models")
    tables = scoring.score_saved_networks(spark, *paths, str(tmp_path))
    skip_reasons = dict(collect_sorted_tuples(tables["skipped"]))
    assert collect_sorted_tuples(tables["metrics"], "symbol") == [
        ("FLAT",),
        ("LONG",),
        ("ONE",),
    ]
    assert [skip_reasons[symbol] for symbol in ("7", "HOLE", "SIXTY")] == [
        "no_model",
        "bad_model",
        "short_history",
    ]
