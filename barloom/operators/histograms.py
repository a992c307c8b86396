"""Equal-width histograms. Every bin except the last excludes its upper edge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.partitioning import repartition_by_keys

FLAT_RANGE_TOLERANCE = 1e-9

_MAX_INT32 = 2**31 - 1
_BIN_BATCH_SIZE = 1 << 16


def _bin_index(value: Column, low: Column, high: Column, n_bins: Column) -> Column:
    return F.least(F.floor((value - low) / (high - low) * n_bins), n_bins - 1).cast(
        "int"
    )


def _edges(low: Column, high: Column, n_bins: Column) -> list[Column]:
    def edge_at(index: Column) -> Column:
        return F.when(index == n_bins, high).otherwise(
            low + index * ((high - low) / n_bins)
        )

    return [
        edge_at(F.col("bin")).alias("lower_edge"),
        edge_at(F.col("bin") + 1).alias("upper_edge"),
    ]


def histogram(
    df: DataFrame,
    column: str,
    n_bins: int = 100,
    extremes: tuple[float, float] | None = None,
) -> DataFrame:
    """Return the count ``n`` per bin from a column's minimum to its maximum, including empty bins.

    A constant column uses the range value +/- 0.5, and a column with no non-null values yields no
    rows. Unless ``extremes`` (min, max) is given, ``df`` is scanned twice and should be
    materialized.
    """
    values = df.select(column).filter(F.col(column).isNotNull())
    minimum, maximum = extremes or values.agg(F.min(column), F.max(column)).first()
    margin = 0.5 if minimum == maximum else 0.0
    bin_spec = (F.lit(minimum) - margin, F.lit(maximum) + margin, F.lit(n_bins))

    counts = values.groupBy(_bin_index(F.col(column), *bin_spec).alias("bin")).agg(
        F.count("*").alias("n")
    )
    bin_indices = df.sparkSession.range(
        0 if minimum is None else n_bins, numPartitions=1
    )
    all_bins = bin_indices.select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .fillna(0, "n")
        .select("bin", *_edges(*bin_spec), "n")
    )


def histogram_by_symbol(panel: DataFrame, column: str) -> DataFrame:
    """Compute a histogram per symbol, with a ``bin_count`` for every bin, including empty ones.

    The number of bins is the larger of the Sturges and Freedman-Diaconis estimates. A symbol with
    constant values gets a single bin covering value +/- 0.5. Extreme outliers can produce millions
    of bins, so bins are batched and repartitioned across tasks before being exploded into rows.
    """
    value = F.col(column)
    symbol_window = Window.partitionBy("symbol")
    with_stats = panel.filter(value.isNotNull()).select(
        "symbol",
        value,
        F.count(value).over(symbol_window).alias("n"),
        F.percentile(value, [0.0, 0.25, 0.75, 1.0]).over(symbol_window).alias("points"),
    )
    minimum, q25, q75, maximum = (F.col("points")[index] for index in range(4))
    is_constant = maximum - minimum < FLAT_RANGE_TOLERANCE
    sturges = F.log2("n") + 1
    freedman_diaconis = F.when(
        q75 - q25 >= FLAT_RANGE_TOLERANCE,
        (maximum - minimum) * F.cbrt("n") / (2 * (q75 - q25)),
    )
    n_bins = F.when(is_constant, 1).otherwise(
        F.ceil(F.greatest(sturges, freedman_diaconis))
    )
    overflow_message = F.format_string(
        "%s needs %d bins, more than an int can number", "symbol", n_bins
    )
    bin_spec_exprs = {
        "low": F.when(is_constant, minimum - 0.5).otherwise(minimum),
        "high": F.when(is_constant, minimum + 0.5).otherwise(maximum),
        "bins": F.when(n_bins > _MAX_INT32, F.raise_error(overflow_message)).otherwise(
            n_bins
        ),
    }
    bin_spec = [F.col(name) for name in bin_spec_exprs]
    counts = (
        with_stats.withColumns(bin_spec_exprs)
        .groupBy("symbol", *bin_spec, _bin_index(value, *bin_spec).alias("bin"))
        .count()
        .groupBy("symbol", *bin_spec)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    first_bin = F.col("first_bin")
    last_bin = F.least(F.col("first_bin") + _BIN_BATCH_SIZE, "bins") - 1
    batch_starts = F.explode(
        F.sequence(F.lit(0), F.col("bins") - 1, F.lit(_BIN_BATCH_SIZE))
    )
    batch_counts = F.map_filter(
        "counts", lambda bin_index, _: bin_index.between(first_bin, last_bin)
    )
    batches = counts.withColumn("first_bin", batch_starts).withColumn(
        "counts", batch_counts
    )
    bin_indices = F.explode(F.sequence(first_bin.cast("int"), last_bin.cast("int")))
    exploded = repartition_by_keys(batches, "symbol", "first_bin").withColumn(
        "bin", bin_indices
    )
    bin_count = F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias(
        "bin_count"
    )
    return exploded.select("symbol", "bin", *_edges(*bin_spec), bin_count)
