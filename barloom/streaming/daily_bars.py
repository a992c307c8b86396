"""Aggregate streaming trades into daily bars, emitting each bar once its day has closed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.dates import SECONDS_PER_DAY, to_utc_date, utc_midnight
from barloom.operators.bars import bar_aggregates, is_valid_trade
from barloom.operators.partitioning import estimate_partition_count
from barloom.schemas import TRADES_SCHEMA
from barloom.session import temporary_settings
from barloom.sources.tables import Tables
from barloom.streaming.inbox import read_file_stream, await_all, start_available_now

GRACE_SECONDS = 3_600

# Spark's watermark starts at 1970 and drops older rows, so event time is shifted forward this much.
_EVENT_TIME_LEAD_DAYS = 800_000

_STATE_PARTITIONS_PER_CORE = 4


def estimate_state_partitions(trades_df: DataFrame) -> int:
    """Estimate the number of state partitions for stored trades, capped at a few per core.

    Every task of a stateful operator reports a metric for every partition, so the size of a
    micro-batch's task results grows quadratically with the partition count.
    """
    num_cores = trades_df.sparkSession.sparkContext.defaultParallelism
    return min(
        estimate_partition_count(trades_df), _STATE_PARTITIONS_PER_CORE * num_cores
    )


def rejection_reason_expr(grace_seconds: int = GRACE_SECONDS) -> Column:
    """Return the reason a trade is excluded from the live bars, or null if it is accepted.

    Lateness is based on ``reported_at``, not arrival time, so bars do not depend on batch size.
    """
    deadline = (
        F.unix_seconds(utc_midnight(to_utc_date("traded_at")))
        + SECONDS_PER_DAY
        + grace_seconds
    )
    return (
        F.when(~is_valid_trade(), "invalid")
        .when(F.col("reported_at") < F.col("traded_at"), "reported_before_trade")
        .when(F.unix_seconds("reported_at") >= deadline, "late")
    )


def aggregate_finalized_daily_bars(
    trades: DataFrame, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Aggregate trades into bars, each emitted once any trade occurs after its day's grace period.

    Redelivered trades are deduplicated by day window rather than by timestamp, so a trade is
    accepted while its day is open, and its ID is evicted from state when the day closes.
    """
    offset_micros = _EVENT_TIME_LEAD_DAYS * SECONDS_PER_DAY * 1_000_000
    return (
        trades.filter(rejection_reason_expr(grace_seconds).isNull())
        .withColumn(
            "event_time", F.timestamp_micros(F.unix_micros("traded_at") + offset_micros)
        )
        .withWatermark("event_time", f"{grace_seconds} seconds")
        .select(
            F.window("event_time", "1 day").alias("day"),
            F.unix_micros("traded_at").alias("instant"),
            "trade_id",
            "symbol",
            "price",
            "shares",
        )
        .dropDuplicates(["day", "trade_id"])
        .groupBy("symbol", "day")
        .agg(*bar_aggregates(F.struct("instant", "trade_id")))
        .withColumn("day", F.date_sub(to_utc_date("day.start"), _EVENT_TIME_LEAD_DAYS))
        .withColumnRenamed("day", "date")
    )


def stream_daily_bars(
    spark: SparkSession,
    inbox: str,
    output: str,
    grace_seconds: int = GRACE_SECONDS,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> Tables:
    """Append each closed day to ``bars``, and late or invalid trades to ``rejected``, exactly once.

    Files must arrive in ``reported_at`` order. Open days are held in checkpointed state. The first
    run fixes ``state_partitions``, which defaults to the session's shuffle partitions.
    """
    trades = read_file_stream(spark, inbox, TRADES_SCHEMA, files_per_batch)
    streams = {
        "bars": aggregate_finalized_daily_bars(trades, grace_seconds),
        "rejected": trades.withColumn(
            "reason", rejection_reason_expr(grace_seconds)
        ).dropna(subset="reason"),
    }

    def start_query(name: str) -> StreamingQuery:
        writer = (
            streams[name]
            .writeStream.format("parquet")
            .option("path", f"{output}/{name}")
        )
        return start_available_now(writer, f"{output}/checkpoints/{name}")

    # A streaming query captures the session config when it starts.
    conf_overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with temporary_settings(spark, conf_overrides):
        queries = [start_query(name) for name in streams]
    await_all(*queries)
    return {
        name: spark.read.schema(stream_df.schema).parquet(f"{output}/{name}")
        for name, stream_df in streams.items()
    }
