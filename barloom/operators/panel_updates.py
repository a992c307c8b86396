"""Update an indicator panel incrementally from its stored state, without a full recompute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.operators.bars import COMPLETENESS_COLUMNS
from barloom.operators.indicators import BAND_PERIOD, with_window_indicators
from barloom.operators.partitioning import repartition_by_keys
from barloom.operators.ranking import top_k_per_group
from barloom.operators.selection import utc_date_expr, drop_null_rows
from barloom.operators.smoothing import with_macd
from barloom.schemas import DAILY_BARS_SCHEMA, KEY_COLUMNS, INCREMENTAL_PANEL_SCHEMA

# Indicators that depend on a symbol's full history, mapped to their state columns on existing rows.
_EMA_STATE_COLUMNS = {
    name: f"carried_{name}" for name in ("ema_12", "ema_26", "macd_signal")
}
_STATE_COLUMNS = _EMA_STATE_COLUMNS | {"obv": "carried_obv"}


def find_recompute_start_dates(first_changes: DataFrame, panel: DataFrame) -> DataFrame:
    """Find the lookback start, ``resume_from``, for each symbol with a ``first_changed`` date.

    This is the date of the 20th preceding row with a close and a volume, or null if there are
    fewer. Each task shuffles at most 20 rows per symbol.
    """
    complete_keys = drop_null_rows(panel, ("close", "volume")).select(*KEY_COLUMNS)
    preceding = complete_keys.join(first_changes, "symbol").filter(
        F.col("date") < F.col("first_changed")
    )
    lookback = top_k_per_group(preceding, [F.desc("date")], BAND_PERIOD, by=["symbol"])
    start_dates = (
        lookback.filter(F.col("place") == BAND_PERIOD)
        .select(*KEY_COLUMNS)
        .toDF("symbol", "resume_from")
    )
    return first_changes.select("symbol").join(start_dates, "symbol", "left")


def filter_from_start_dates(df: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Keep the raw or panel rows of each symbol in ``start_dates``, from ``resume_from`` onward."""
    is_in_range = F.coalesce(utc_date_expr(df) >= F.col("resume_from"), F.lit(True))
    return df.join(start_dates, "symbol").filter(is_in_range).select(df.columns)


def compute_panel_upserts(
    bars: DataFrame,
    panel: DataFrame,
    num_partitions: int | None = None,
    merge_existing: bool = False,
) -> DataFrame:
    """Compute the upserts that make an incremental ``panel`` match a full rebuild from ``bars``.

    Only each symbol's rows from its first new or revised bar onward are computed and returned.
    The panel is not shuffled if its bucket count equals ``num_partitions``.

    With ``merge_existing``, ``bars`` is treated as a delta and merged with the panel's own bars.
    If both have a bar for the same day, the more complete one is kept.
    """
    bar = F.struct(*COMPLETENESS_COLUMNS)
    state_cols = [
        F.col(name).alias(state_name) for name, state_name in _STATE_COLUMNS.items()
    ]
    existing = panel.select(
        *KEY_COLUMNS, F.struct(bar.alias("bar"), *state_cols).alias("held")
    )
    combined = repartition_by_keys(bars, "symbol", tasks=num_partitions).unionByName(
        existing, allowMissingColumns=True
    )
    # Sort each incoming bar directly after the existing panel row for the same day.
    is_incoming = F.col("held").isNull()
    window = Window.partitionBy("symbol").orderBy("date", is_incoming)
    same_day_existing = F.when(
        F.lag("date").over(window) == F.col("date"), F.lag("held").over(window)
    )
    is_last_of_day = ~F.lead("date").over(window).eqNullSafe(F.col("date"))
    keep_row, resolved_bar = (
        (is_last_of_day, F.greatest(bar, "held.bar"))
        if merge_existing
        else (is_incoming, bar)
    )
    merged = (
        combined.withColumns(
            {"held": F.coalesce("held", same_day_existing), "counts": keep_row}
        )
        .filter("counts")
        .withColumn("winner", resolved_bar)
    )
    is_changed = ~F.col("winner").eqNullSafe(F.col("held.bar"))
    compared = merged.select(
        *KEY_COLUMNS, "winner.*", "held.*", is_changed.alias("differs")
    ).drop("bar")
    needs_recompute = F.max("differs").over(
        rolling.cumulative_window(rolling.series_window())
    )
    flagged = compared.withColumn("is_new", needs_recompute)
    valid_state = {
        name: F.when(~F.col("is_new"), F.col(name)) for name in _STATE_COLUMNS.values()
    }
    return _compute_incremental_rows(
        _trim_to_lookback(flagged).withColumns(valid_state)
    )


def get_panel_tail(panel: DataFrame) -> DataFrame:
    """Return the trailing rows of an incremental panel needed to compute future indicators."""
    return _trim_to_lookback(panel.withColumn("is_new", F.lit(False))).drop("is_new")


def find_late_bars(tail: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the late bars ``extend_panel`` skips, with their symbol's ``published_to`` date."""
    watermarks = tail.groupBy("symbol").agg(F.max("date").alias("published_to"))
    return bars.join(watermarks, "symbol").filter(
        F.col("date") <= F.col("published_to")
    )


def extend_panel(
    tail: DataFrame, bars: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute incremental panel rows for ``bars``, resuming from the output of ``get_panel_tail``.

    Bars dated on or before the end of their symbol's tail are skipped because they would change
    published rows. Use ``compute_panel_upserts`` for those.
    """
    existing = tail.select(
        *DAILY_BARS_SCHEMA.names, *_STATE_COLUMNS
    ).withColumnsRenamed(_STATE_COLUMNS)
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        bars.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    is_new, day = F.col("is_new"), F.col("date")
    watermark = F.max(F.when(~is_new, day)).over(
        rolling.unbounded_window(rolling.series_window())
    )
    is_late = F.coalesce(is_new & (day <= watermark), F.lit(False))
    flagged = repartition_by_keys(combined, "symbol", tasks=num_partitions).withColumn(
        "is_overtaken", is_late
    )
    return _compute_incremental_rows(
        flagged.filter(~F.col("is_overtaken")).drop("is_overtaken")
    )


def _trim_to_lookback(df: DataFrame) -> DataFrame:
    """Keep the rows flagged ``is_new`` and the 20 existing rows before them.

    If necessary, the lookback extends to the last existing row with both a close and a volume,
    because the moving averages and on-balance volume resume from that row.
    """
    window = rolling.series_window()
    is_anchor = (
        ~F.col("is_new") & F.col("close").isNotNull() & F.col("volume").isNotNull()
    )
    anchor_date = F.max(F.when(is_anchor, F.col("date"))).over(
        rolling.unbounded_window(window)
    )
    is_recent = F.lead("is_new", BAND_PERIOD, True).over(window)
    is_needed = is_recent | F.coalesce(F.col("date") >= anchor_date, F.lit(True))
    return df.withColumn("needed", is_needed).filter("needed").drop("needed")


def _compute_incremental_rows(df: DataFrame) -> DataFrame:
    """Compute the incremental panel rows for the rows flagged ``is_new``."""
    obv_offset = rolling.last_non_null(
        F.col("carried_obv") - F.col("obv"), rolling.series_window()
    )
    windowed = with_window_indicators(df).withColumn(
        "obv", F.col("obv") + F.coalesce(obv_offset, F.lit(0))
    )
    indicators = with_macd(windowed, resume_from=tuple(_EMA_STATE_COLUMNS.values()))
    return indicators.filter("is_new").select(INCREMENTAL_PANEL_SCHEMA.names)
