"""Back-adjust price history for splits and dividends so that prices are comparable over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.functions.dates import to_utc_date
from barloom.functions.scalar import is_finite
from barloom.schemas import KEY_COLUMNS, PRICE_COLUMNS


def extract_corporate_actions(feed: DataFrame) -> DataFrame:
    """Return the most recently fetched positive ``split`` and ``dividend`` per symbol and day.

    Ties on ``fetched_at`` resolve to the largest value.
    """

    def is_reported(column: str) -> Column:
        return is_finite(column) & (F.col(column) > 0)

    def latest_value(column: str) -> Column:
        return F.max(F.when(is_reported(column), F.struct("fetched_at", column)))[
            column
        ]

    dated_rows = feed.dropna(subset="date")
    action_rows = dated_rows.filter(
        is_reported("stock_splits") | is_reported("dividends")
    )
    return action_rows.groupBy("symbol", to_utc_date("date").alias("date")).agg(
        latest_value("stock_splits").alias("split"),
        latest_value("dividends").alias("dividend"),
    )


def adjust_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Multiply unadjusted prices by ``price_factor``, the product of all later actions' factors.

    A split s has factor 1/s and multiplies earlier volumes by s. A dividend d has factor 1 - d/c,
    where c is the last close before its date, or 1 unless c exceeds d. An action applies even if
    there is no bar on its date. Actions are unioned with the bars, so only one shuffle is needed.
    """
    combined = bars.withColumn("is_bar", F.lit(True)).unionByName(
        actions.withColumn("is_bar", F.lit(False)), allowMissingColumns=True
    )
    symbol_window = Window.partitionBy("symbol")
    lookback_window = rolling.preceding_window(symbol_window.orderBy("date", "is_bar"))
    lookahead_window = rolling.cumulative_window(
        symbol_window.orderBy(F.desc("date"), F.desc("is_bar"))
    )

    prev_close = F.last("close", ignorenulls=True).over(lookback_window)
    dividend = F.col("dividend")
    split_ratio = F.coalesce("split", F.lit(1.0))
    factor = (
        F.when(prev_close > dividend, 1 - dividend / prev_close).otherwise(1.0)
        / split_ratio
    )
    with_factors = combined.withColumn("factor", factor).withColumns(
        {
            "price_factor": F.product("factor").over(lookahead_window),
            "shares": F.product(split_ratio).over(lookahead_window),
        }
    )
    return with_factors.filter("is_bar").select(
        *KEY_COLUMNS,
        *((F.col(name) * F.col("price_factor")).alias(name) for name in PRICE_COLUMNS),
        (F.col("volume") * F.col("shares")).alias("volume"),
        "price_factor",
    )
