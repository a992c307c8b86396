"""Approximate maximum inner product search (MIPS) using multi-probe p-stable LSH.

Vectors are augmented with an extra dimension that equalizes their norms, which reduces MIPS to
Euclidean nearest neighbour search. Each hash quantizes a Gaussian projection into equal-width
slots (Datar et al., 2004). A query also probes the buckets across its nearest slot boundaries,
most probable first (Lv et al., 2007). Candidates from all tables are merged and reranked by
exact score.
"""

import heapq
import math
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays, vector_search
from barloom.llm.vector_search import (
    NO_SCORE_THRESHOLD,
    SHARD_COMPONENTS,
    VectorStats,
    SearchResult,
    Reranker,
)


@dataclass(frozen=True)
class LshConfig:
    """LSH index parameters and target recall.

    Slot width and probe count are tuned on at most ``sample_queries`` queries, sampled by id
    hash. Their ground-truth neighbours are computed by brute force over all rows.
    """

    tables: int = 24
    hashes_per_table: int = 10
    max_probes_per_table: int = 128
    target_recall: float = 0.96
    sample_queries: int = 256
    seed: int = 42
    shard_components: int = SHARD_COMPONENTS


def approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: LshConfig = LshConfig(),
    exclude_own: bool = True,
) -> DataFrame:
    """Return the approximate top-k vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a one-based ``rank``, ``vec_id`` and the exact double-precision ``score``. Ties
    are broken by smallest id, and ``exclude_own`` excludes self-matches. All rows are indexed and
    bucket sizes are not capped. Until a query has k results, any shard with fewer than k
    candidates falls back to a full scan, so k results are returned whenever that many exist.

    Rows are skipped if the id or vector is null, the vector is zero or empty, or any component
    is null or non-finite. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. The result is empty if either input is empty.
    """
    valid_dfs = [_filter_valid_vectors(df) for df in (queries, vectors)]
    vector_stats = tuple(map(vector_search.extent_of, valid_dfs))
    family = fit_hash_family(*valid_dfs, vector_stats, k, config, exclude_own)
    return vector_search.search_shards(
        *valid_dfs,
        vector_stats,
        partial(HashTables, family),
        k,
        exclude_own,
        shard_components=config.shard_components,
    )


def measure_recall(
    results_df: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool = True,
) -> float:
    """Return recall@k: the fraction of true top-k neighbours present in ``results_df``.

    Ground truth is computed by brute force over all vectors, so pass a sample of the queries for
    large tables. Rows are filtered as in ``approximate_neighbours``. Recall is 1 if there are no
    true neighbours.
    """
    valid_dfs = [_filter_valid_vectors(df) for df in (queries, vectors)]
    vector_stats = tuple(map(vector_search.extent_of, valid_dfs))
    ground_truth_df = vector_search.search_shards(
        *valid_dfs, vector_stats, _BruteForceIndex, k, exclude_own
    )
    join_keys = ["query_id", "vec_id"]
    hits_df = results_df.select(join_keys).distinct().withColumn("hit", F.lit(True))
    n_hits, n_true = (
        ground_truth_df.join(hits_df, join_keys, "left")
        .agg(F.count("hit"), F.count("*"))
        .first()
    )
    return n_hits / n_true if n_true else 1.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = vector_search.squared_norm()
    return vector_search.filter_finite_vectors(df).filter(
        (squared_norm > 0) & (squared_norm < math.inf)
    )


def generate_perturbation_sets(n_hashes: int, max_sets: int) -> np.ndarray:
    """Return the most probable perturbation sets as 0/1 rows, starting with the empty set.

    Column j represents the query's j-th nearest slot boundary. Sets are generated by shift
    (advance the last boundary) and expand (append the next one) operations, in ascending order
    of their expected sum of squared distances.
    """
    ranks = np.arange(1, n_hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    expected_costs = np.concatenate(
        [near_costs, (1 - ranks / (n_hashes + 1) + near_costs)[::-1]]
    )
    last_index = len(expected_costs) - 1
    selected_sets = [()]
    heap = [(expected_costs[0], (0,))]
    while heap and len(selected_sets) < max_sets:
        _, boundaries = heapq.heappop(heap)
        if not any(last_index - boundary in boundaries for boundary in boundaries):
            selected_sets.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) <= last_index:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in boundaries for boundary in range(last_index + 1)]
            for boundaries in selected_sets
        ],
        int,
    )


@dataclass(frozen=True)
class HashFamily:
    """Seeded hash functions for all tables, and the number of buckets to probe."""

    config: LshConfig
    dimensions: int
    radius: float
    slot_width: float = 1.0
    probes: int = 1

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Projections, offsets and the multipliers that combine a table's slots into a 64-bit key."""
        rng = np.random.default_rng(self.config.seed)
        shape = (self.config.tables, self.config.hashes_per_table)
        projections = rng.standard_normal((self.dimensions + 1, math.prod(shape)))
        return projections, rng.random(shape), rng.integers(1 << 62, size=shape) * 2 + 1

    @cached_property
    def _sets(self) -> np.ndarray:
        return generate_perturbation_sets(
            self.config.hashes_per_table, self.config.max_probes_per_table
        )

    def lift_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Divide rows by the radius and append a dimension that gives them unit norm."""
        scaled = matrix / self.radius
        return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])

    def lift_query(self, query: np.ndarray) -> np.ndarray:
        """Normalize the query and append a zero for the extra dimension."""
        return np.append(query / np.linalg.norm(query), 0.0)

    def keys(self, lifted_rows: np.ndarray) -> np.ndarray:
        """Return each row's bucket key in each table. Keys include the table index."""
        return self._key(np.floor(self._positions(lifted_rows)))

    def probe_keys(self, lifted_query: np.ndarray) -> np.ndarray:
        """Return the keys to probe in all tables, by ascending squared boundary distance."""
        position = self._positions(lifted_query[None])[0]
        slot = np.floor(position)
        multipliers = self._functions[2]
        distances = np.hstack([position - slot, 1 - (position - slot)])
        boundary_order = np.argsort(distances, axis=1)
        key_deltas = np.take_along_axis(
            np.hstack([-multipliers, multipliers]), boundary_order, axis=1
        )
        costs = (
            np.take_along_axis(distances, boundary_order, axis=1) ** 2 @ self._sets.T
        )
        top_probes = np.argpartition(costs, self.probes - 1, axis=None)[: self.probes]
        table_idx, set_idx = np.divmod(
            top_probes[np.argsort(costs.flat[top_probes])], len(self._sets)
        )
        return self._key(slot)[table_idx] + np.einsum(
            "ij,ij->i", self._sets[set_idx], key_deltas[table_idx]
        )

    def widest_search(self) -> "HashFamily":
        """Return a copy that uses the maximum number of probes the config allows."""
        return replace(self, probes=self.config.tables * len(self._sets))

    def _positions(self, lifted_vectors: np.ndarray) -> np.ndarray:
        projections, offsets, _ = self._functions
        return (lifted_vectors @ projections).reshape(
            -1, *offsets.shape
        ) / self.slot_width + offsets

    def _key(self, slots: np.ndarray) -> np.ndarray:
        combined_hash = (slots.astype(np.int64) * self._functions[2]).sum(axis=-1)
        return combined_hash + np.arange(self.config.tables)


class HashTables:
    """LSH index for one shard, storing the buckets of all tables in one sorted key array."""

    def __init__(self, family: HashFamily, matrix: np.ndarray) -> None:
        self._family = family
        self._n_rows = len(matrix)
        self._reranker = Reranker(matrix)
        chunks = np.array_split(matrix, len(matrix) // 4096 + 1)
        keys = np.concatenate(
            [family.keys(family.lift_rows(chunk)) for chunk in chunks]
        ).ravel()
        order = np.argsort(keys)
        self._keys, self._sizes = np.unique(keys[order], return_counts=True)
        self._starts = arrays.lengths_to_offsets(self._sizes)
        self._rows = order // family.config.tables

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that fall in a probed bucket."""
        keys = np.sort(self._family.probe_keys(self._family.lift_query(query)))
        positions = self._keys.searchsorted(keys)
        positions = positions[positions < len(self._keys)]
        buckets = positions[self._keys[positions] == keys[: len(positions)]]
        is_candidate = np.zeros(self._n_rows, bool)
        is_candidate[
            self._rows.take(arrays.ranges(self._starts[buckets], self._sizes[buckets]))
        ] = True
        return is_candidate

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        score_threshold: float,
    ) -> SearchResult:
        """Return the top-k candidates and their scores, skipping ``excluded_rows``."""
        is_candidate = self.candidates(query)
        is_candidate[excluded_rows] = False
        candidate_rows = np.flatnonzero(is_candidate)
        if len(candidate_rows) < k and score_threshold == NO_SCORE_THRESHOLD:
            candidate_rows = np.delete(np.arange(self._n_rows), excluded_rows)
        return self._reranker.best(candidate_rows, query, k)


class _BruteForceIndex:
    def __init__(self, matrix: np.ndarray) -> None:
        self._rows = np.arange(len(matrix))
        self._reranker = Reranker(matrix)

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        score_threshold: float,
    ) -> SearchResult:
        return self._reranker.best(np.delete(self._rows, excluded_rows), query, k)


def fit_hash_family(
    queries: DataFrame,
    vectors: DataFrame,
    vector_stats: tuple[VectorStats, VectorStats],
    k: int,
    config: LshConfig = LshConfig(),
    exclude_own: bool = True,
) -> HashFamily:
    """Fit a hash family that reaches the target recall on a query sample with the fewest probes.

    Only the sampled queries and their true top-k neighbours are collected to the driver.
    """
    dimensions = max(stats.width for stats in vector_stats)
    family = HashFamily(config, dimensions, vector_stats[1].radius)
    sample_hash = F.xxhash64(F.lit(config.seed), "vec_id")
    query_sample = (
        queries.orderBy(sample_hash, "vec_id", "embedding")
        .limit(config.sample_queries)
        .toArrow()
    )
    ground_truth = vector_search.search_shards(
        queries.sparkSession.createDataFrame(query_sample, queries.schema),
        vectors,
        (vector_stats[0]._replace(rows=len(query_sample)), vector_stats[1]),
        _BruteForceIndex,
        k,
        exclude_own,
        shard_components=config.shard_components,
    ).toArrow()
    if not len(ground_truth):
        return family
    neighbour_ids_df = F.broadcast(
        vectors.sparkSession.createDataFrame(ground_truth.select(["vec_id"]))
    )
    neighbour_vectors = vectors.join(neighbour_ids_df, "vec_id", "left_semi").groupBy(
        "vec_id"
    )
    neighbour_vectors = neighbour_vectors.agg(
        F.min("embedding").alias("embedding")
    ).toArrow()
    ids, matrix = vector_search.to_matrix(neighbour_vectors, dimensions, np.float64)
    neighbours = family.lift_rows(matrix)[
        ids.searchsorted(ground_truth["vec_id"].to_numpy())
    ]
    query_ids = ground_truth["query_id"].to_numpy()
    examples = [
        (family.lift_query(query), neighbours[query_ids == query_id])
        for query_id, query in zip(
            *vector_search.to_matrix(query_sample, dimensions, np.float64)
        )
    ]
    return _tune_hash_family(family, examples)


def _tune_hash_family(
    family: HashFamily, examples: list[tuple[np.ndarray, np.ndarray]]
) -> HashFamily:
    """Increase the slot width until the target recall is reachable within the probe budget.

    The initial width is twice the median neighbour distance.
    """
    distances = np.concatenate(
        [np.linalg.norm(neighbours - query, axis=1) for query, neighbours in examples]
    )
    family = replace(
        family.widest_search(), slot_width=max(2 * float(np.median(distances)), 1e-6)
    )
    while True:
        required_probes = np.concatenate(
            [_count_required_probes(family, *example) for example in examples]
        )
        n_probes = np.quantile(
            required_probes, family.config.target_recall, method="higher"
        )
        if n_probes <= family.probes:
            return replace(family, probes=max(int(n_probes), family.config.tables))
        family = replace(family, slot_width=1.25 * family.slot_width)


def _count_required_probes(
    family: HashFamily, query: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return the probes needed to find each neighbour, or the probe budget + 1 if it is missed."""
    probe_keys = family.probe_keys(query)
    neighbour_keys = family.keys(neighbours)
    order = np.argsort(probe_keys)
    probe_idx = order[
        probe_keys.searchsorted(neighbour_keys, sorter=order).clip(max=len(order) - 1)
    ]
    return (
        np.where(
            probe_keys[probe_idx] == neighbour_keys, probe_idx, len(probe_keys)
        ).min(axis=1)
        + 1
    )
