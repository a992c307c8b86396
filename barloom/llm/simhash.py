"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When fingerprints are split into blocks, two that differ in at most k bits differ in at most k
blocks. Joining on every combination of all but k blocks therefore finds all near-duplicate pairs
(Manku, Jain and Das Sarma, 2007). Candidate pairs are then verified by Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barloom.functions.scalar import ColumnOrName
from barloom.llm import arrays
from barloom.llm.graph import connected_components
from barloom.llm.skew import salted_min_or_max, with_salt
from barloom.sources.tables import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_BUCKET_KEYS = ["mask", "key"]
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and bucketing settings for near-duplicate detection.

    Only ``shingle_words`` and ``max_distance`` affect the result. Each join key uses
    ``key_blocks`` of the ``key_blocks + max_distance`` blocks. The defaults give six 32-bit keys,
    which are selective enough for billions of documents. Buckets with more than ``bucket_size``
    fingerprints are split on finer blocks before pairwise comparison.
    """

    shingle_words: int = 3
    max_distance: int = 2
    key_blocks: int = 2
    bucket_size: int = 1024

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.key_blocks) < 1 or self.max_distance < 0:
            raise ValueError(
                "Shingles and keys cannot be empty, nor a distance negative"
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "bucket_size must be at least 2 to the power of max_distance"
            )


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, including duplicates. Text shorter than one shingle
    is treated as a single shingle. Null text and text with no words hash to 0.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        contents = arrays.to_list(texts.cast(pa.large_binary()))
        return pa.array(
            [_compute_simhash(content, shingle_words) for content in contents],
            pa.int64(),
        )

    return arrays.map_texts(hash_texts, text, "long")


def _compute_simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_groups(
    documents_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each (``doc_id``, ``text``) row.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates,
    including its own. Null and empty texts have fingerprint 0 and are matched normally. Duplicate
    input rows produce duplicate output rows. Rows with a null id add no edges and get a null
    component. Other columns are ignored, and empty input produces an empty result.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search.
    """
    fingerprints_df = documents_df.select(
        F.col("doc_id").cast("long"),
        fingerprint("text", config.shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(with_salt(fingerprints_df, "doc_id"))
    has_id = F.col("doc_id").isNotNull()
    min_ids_df = materialize(
        salted_min_or_max(
            fingerprints_df.filter(has_id), "fingerprint", "doc_id", F.min
        )
    )
    min_ids_df = min_ids_df.withColumnRenamed("of_key", "first_id")

    distinct_df = min_ids_df.filter(F.col("of_salt") == F.col("first_id")).select(
        "first_id", "fingerprint"
    )
    roots_df = connected_components(_build_similarity_edges(distinct_df, config))
    roots_df = roots_df.select(
        "node.fingerprint", F.col("root.first_id").alias("root_id")
    )
    labels_df = min_ids_df.join(roots_df, "fingerprint", "left")
    component_id = F.when(has_id, F.coalesce("root_id", "first_id")).alias(
        "component_id"
    )
    labelled_df = fingerprints_df.join(labels_df, ["fingerprint", "salt"], "left")
    return labelled_df.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id are deduplicated, keeping the first in text order. Rows with a null id
    are always kept. Null and empty texts form a single group.
    """
    groups_df = find_near_duplicate_groups(documents_df, config)
    canonical_ids_df = groups_df.filter(
        F.col("doc_id") == F.col("component_id")
    ).select("doc_id")
    keyed_df = documents_df.select("doc_id", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    unique_df = keyed_df.withColumn("place", row_number).filter(F.col("place") == 1)
    deduplicated_df = unique_df.join(canonical_ids_df, "doc_id", "left_semi")
    return deduplicated_df.select("row.*").union(
        documents_df.filter(F.col("doc_id").isNull())
    )


def _build_similarity_edges(
    fingerprints_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Build at most one edge per bucket row, preserving the near-duplicate graph's components."""
    bucketed_df = (
        _assign_bounded_buckets(fingerprints_df, config)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    node_type = "struct<first_id: long, fingerprint: long>"
    return bucketed_df.mapInArrow(
        partial(_self_join_buckets, max_distance=config.max_distance),
        f"node {node_type}, other {node_type}",
    )


def _build_key_masks(config: SimHashConfig) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks that forms a join key."""
    n_blocks = config.key_blocks + config.max_distance
    block_masks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    key_masks = [
        sum(combination) for combination in combinations(block_masks, config.key_blocks)
    ]
    return np.array(key_masks, np.uint64).view(np.int64).tolist()


def _assign_bounded_buckets(
    fingerprints_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that every near-duplicate pair shares one.

    Oversized buckets are split by reapplying the pigeonhole principle: the bits that vary within
    the bucket are divided into k + 1 blocks, and a near-duplicate pair must match on at least one.
    """

    def explode_bucket_keys(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select(
            "first_id", "fingerprint", F.explode(masks).alias("mask")
        )
        return exploded_df.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    bucketed_df = explode_bucket_keys(
        fingerprints_df, F.lit(_build_key_masks(config)).cast("array<long>")
    )
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    bounded_dfs = []
    while True:
        bucket_stats_df = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized_df = materialize(
            bucket_stats_df.filter(F.col("size") > config.bucket_size)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, bucketed_df)
        bounded_dfs.append(bucketed_df.join(oversized_df, _BUCKET_KEYS, "left_anti"))
        refined_df = oversized_df.withColumn(
            "finer", _refine_masks(F.col("varying"), config.max_distance + 1)
        )
        bucketed_df = materialize(
            explode_bucket_keys(
                bucketed_df.join(refined_df, _BUCKET_KEYS), F.col("finer")
            ).distinct()
        )


def _refine_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Return one mask per block of varying bits, each also including all the constant bits."""
    bit_masks = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit))"
    )
    varying_bit_masks = F.filter(
        bit_masks, lambda bit: varying_bits.bitwiseAND(bit) != 0
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(
            varying_bit_masks, lambda _, index: index % n_blocks == block
        )
        return F.aggregate(
            block_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(n_blocks))), build_mask)


def _self_join_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each sorted bucket and reduce the verified pairs to one star graph per component."""
    for batch in arrays.rebatch_by_group(batches, _BUCKET_KEYS):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        offsets = arrays.group_offsets(batch, _BUCKET_KEYS)
        bucket_end = np.repeat(offsets[1:], np.diff(offsets))
        row_indices = np.arange(batch.num_rows)
        left, roots = row_indices, row_indices.copy()
        for shift in count(1):
            left = left[left + shift < bucket_end[left]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + shift])
                <= max_distance
            ]
            roots = _union_components(roots, matches, matches + shift)
        nodes = batch.select(["first_id", "fingerprint"]).to_struct_array()
        order = np.lexsort((batch["first_id"].to_numpy(), roots))
        centres = order[np.searchsorted(roots[order], roots)]
        leaves = row_indices[centres != row_indices]
        yield pa.record_batch(
            {"node": nodes.take(leaves), "other": nodes.take(centres[leaves])}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each (left, right) pair using vectorized union-find and return every row's root."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
