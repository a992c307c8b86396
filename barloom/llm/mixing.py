"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into fixed-size token blocks.
Output slots follow a golden-ratio sequence and are mapped to sources by cumulative weight;
a source's n-th slot receives its n-th block. This keeps source proportions close to their
targets in every contiguous range of the mix, as well as overall.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import InputError
from barloom.functions.scalar import ColumnOrName
from barloom.llm import arrays
from barloom.llm.skew import (
    join_null_safe,
    get_shuffle_partitions,
    with_cumulative_offset,
)
from barloom.schemas import DOUBLE, INT, LONG, STRING, build_schema
from barloom.sources.tables import create_local_table, materialize

# One row per source is collected and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 1_000_000

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_SOURCES_SCHEMA = build_schema(
    source=STRING, source_no=INT, source_size=LONG, target=DOUBLE, quota=LONG
)
_PIECE_COLUMNS = (
    "slot",
    "position",
    "doc_id",
    "source",
    "size",
    "epoch",
    "start",
    "length",
)

# Weights by source name, or a function from names (sorted by code point, nulls last) to weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    The mix targets ``total_share`` times the input token count, with each source capped at
    ``max_epochs`` epochs.
    """

    total_share: float = 1.0
    max_epochs: float = 2.0
    block_tokens: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.total_share, self.max_epochs) < 0 or self.block_tokens < 1:
            raise ValueError(
                "A share or a number of epochs cannot be negative, nor a block empty"
            )


class MixPlan(NamedTuple):
    """The token layout and per-document statistics of a mix.

    ``pieces`` has one row per document span: ``length`` tokens from offset ``start`` of the
    document (``doc_id``, ``source``, ``size``), placed at ``position`` within the block in
    ``slot`` during ``epoch``.
    ``documents`` has each document's ``doc_id``, ``source``, ``source_no``, ``size``,
    ``source_size``, ``target`` and ``taken``, the number of tokens sampled including repeats.
    """

    pieces: DataFrame
    documents: DataFrame


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""

    def count_words(texts: pa.Array) -> pa.Array:
        offsets, data = arrays.unpack_bytes(texts)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        follows_boundary = np.append(True, is_space)
        follows_boundary[offsets] = True
        word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
        return pa.array(np.diff(np.searchsorted(word_starts, offsets)))

    return arrays.map_texts(count_words, text, "long")


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate a total by weight, redistributing the excess until no share exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        remaining = total - caps[is_capped].sum()
        shares = np.where(
            is_capped,
            caps,
            remaining * weights / uncapped_weight if uncapped_weight else 0.0,
        )
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps


def golden_stride(n_slots: int) -> int:
    """Return a near-golden-ratio stride that is coprime to ``n_slots``, so it visits every slot.

    The sequence's discrepancy is bounded by the sum of the continued fraction terms of
    stride / n_slots, so the nearby stride with the smallest sum is selected.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend, divisor = 0, n_slots, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal_stride = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal_stride - 64), ideal_stride + 65),
        key=lambda stride: abs(stride - ideal_stride),
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_partial_quotients,
    )


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Assign slots to sources, returning zero-based ``slot``, ``source_no`` and ``block``.

    ``block`` is the slot's rank within its source. Each source gets exactly one slot per block.
    """
    bounds = arrays.lengths_to_offsets(np.array(block_counts, np.int64))
    n_slots = int(bounds[-1])

    @F.arrow_udf("int")
    def lookup_source(points: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, points.to_numpy(), "right") - 1, pa.int32()
        )

    scaled_slot = F.col("slot").cast("decimal(19, 0)") * golden_stride(n_slots)
    point = (scaled_slot % max(n_slots, 1)).cast("long")
    slots_df = materialize(
        spark.range(n_slots).toDF("slot").withColumn("source_no", lookup_source(point))
    )
    range_bucket = F.floor(
        F.col("slot") / (n_slots // get_shuffle_partitions(spark) + 1)
    )
    ranked_df = with_cumulative_offset(
        slots_df, ["source_no"], range_bucket, ["slot"], F.lit(1)
    )
    return ranked_df.withColumnRenamed("offset", "block")


def mix_sources(
    sizes_df: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a mix plan from rows of ``doc_id``, ``source`` and ``size`` (in tokens).

    Each source contributes its target rounded to a whole token, so only its last block can be
    partial and only its last document truncated. No document repeats until its source is
    exhausted. The plan depends on the seed but not on partitioning.

    Null is a valid source and id. Sources without a weight default to 0. Null or negative sizes
    count as 0 and contribute no tokens. Rows with the same id and source are merged by summing
    their sizes. Other columns are ignored, and empty input produces an empty mix.
    """
    total_size = F.sum(F.greatest(F.col("size").cast("long"), F.lit(0))).alias("size")
    sizes_df = materialize(
        sizes_df.groupBy("doc_id", F.col("source").cast("string")).agg(total_size)
    )
    source_targets = _compute_source_targets(sizes_df, weights, config)
    targets_df = F.broadcast(
        create_local_table(sizes_df.sparkSession, source_targets, _SOURCES_SCHEMA)
    )
    documents_df = join_null_safe(sizes_df, targets_df, ["source"])

    block_counts = [-(-quota // config.block_tokens) for *_, quota in source_targets]
    schedule_df = build_source_schedule(sizes_df.sparkSession, block_counts)
    pieces_df = schedule_df.join(
        _build_shuffled_blocks(documents_df, config), ["source_no", "block"]
    )
    usage_df = pieces_df.groupBy("source_no", "doc_id").agg(
        F.sum("length").alias("taken")
    )
    documents_df = join_null_safe(
        documents_df.drop("quota"), usage_df, ["source_no", "doc_id"], "left"
    )
    return MixPlan(pieces_df.select(*_PIECE_COLUMNS), documents_df.fillna(0, "taken"))


def mix_documents(
    documents_df: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample documents to match the source weights by word count, preserving all columns.

    Each partition is sorted in schedule order, so sources are interleaved and repeats spread out.
    Texts are never truncated: the document at each source's cutoff is included if at least half
    of it is sampled. Null and empty texts have no words and are dropped. Rows with the same id
    and source are sampled together, and rows with a null id are keyed by a hash of their text.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias(
        "doc_id"
    )
    source = F.col("source").cast("string")
    sizes_df = documents_df.select(doc_key, source, word_count("text").alias("size"))
    pieces_df = mix_sources(sizes_df, weights, config).pieces
    usage_df = pieces_df.groupBy("doc_id", "source", "epoch", "size").agg(
        F.sum("length").alias("taken"), F.min("slot").alias("slot")
    )
    selected_df = usage_df.filter(2 * F.col("taken") >= F.col("size"))
    keyed_df = documents_df.select(doc_key, source, F.struct("*").alias("row"))
    mixed_df = join_null_safe(keyed_df, selected_df, ["doc_id", "source"])
    return mixed_df.sortWithinPartitions("slot").select("row.*")


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, config: MixConfig
) -> list[tuple]:
    source_sizes = dict(
        sizes_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise InputError(f"A mix can have at most {MAX_SOURCES} sources")
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if len(source_weights) != len(names) or not all(
        0 <= weight < math.inf for weight in source_weights
    ):
        raise ValueError("Every source needs one finite weight that is not negative")
    available_tokens = np.array([source_sizes[name] for name in names], float)
    caps = config.max_epochs * available_tokens
    targets = allocate_capped_shares(
        config.total_share * available_tokens.sum(),
        np.array(source_weights, float),
        caps,
    )
    return [
        (
            name,
            source_no,
            source_sizes[name],
            target,
            min(round(target), math.floor(cap)),
        )
        for source_no, (name, target, cap) in enumerate(
            zip(names, targets.tolist(), caps)
        )
    ]


def _build_shuffled_blocks(documents_df: DataFrame, config: MixConfig) -> DataFrame:
    """Shuffle each source's documents per epoch and split them at block boundaries."""
    eligible_df = documents_df.filter((F.col("size") > 0) & (F.col("quota") > 0))
    epochs_df = eligible_df.withColumn(
        "epoch", F.expr("explode(sequence(0L, (quota - 1) div source_size))")
    )
    epochs_df = epochs_df.withColumn(
        "lot", F.xxhash64(F.lit(config.seed), "epoch", "doc_id")
    )
    range_bucket = F.shiftright(
        "lot", 64 - get_shuffle_partitions(documents_df.sparkSession).bit_length()
    )
    offsets_df = with_cumulative_offset(
        epochs_df,
        ["source_no", "epoch"],
        range_bucket,
        ["lot", "doc_id"],
        F.col("size"),
    )

    doc_start = F.col("epoch") * F.col("source_size") + F.col("offset")
    spans_df = offsets_df.withColumns(
        {"first": doc_start, "end": F.least(doc_start + F.col("size"), "quota")}
    )
    block_size = config.block_tokens
    block_index = F.explode(
        F.expr(f"sequence(first div {block_size}, (end - 1) div {block_size})")
    )
    pieces_df = spans_df.filter(F.col("first") < F.col("end")).withColumn(
        "block", block_index
    )
    block_start = F.col("block") * block_size
    piece_start = F.greatest("first", block_start)
    return pieces_df.withColumns(
        {
            "position": piece_start - block_start,
            "start": piece_start - F.col("first"),
            "length": F.least("end", block_start + block_size) - piece_start,
        }
    )
