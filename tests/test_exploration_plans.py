"""Tests that the report's per-symbol tables are computed without shuffling the panel."""

import pytest
from barloom.operators.indicators import build_indicator_panel
from barloom.plans.exploration import explore_panel
from barloom.queries import inputs
from barloom.schemas import BAR_STORE_SCHEMA, PANEL_NUMERIC_COLUMNS
from barloom.sources.tables import write_table


def test_moments_and_rolling_series_need_no_shuffle(
    spark, small_dir, tmp_path, written_plans
):
    explore_panel(spark, inputs.write_temp_panel(spark, small_dir), str(tmp_path))
    (moments_plan,) = (
        plan for plan in written_plans.values() if "reduce_symbol" in plan
    )
    assert "Exchange" not in moments_plan
    assert "Exchange" not in written_plans[f"{tmp_path}/rolling_series"]
