"""Searching a table of vectors that is cut into shards, each indexed inside a task.

Shards go by a hash of the id, so a crowd of equal vectors is spread evenly. Every block of queries
visits every shard, in waves of growing size. After a wave, each query's best k are written to the
shared folder, and its k-th score is the floor for the next wave: an index need not look below it,
and nothing below it is sent on. So a wave adds a few times k rows per query to the merge, however
many shards it has.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from barloom.functions.scalar import is_finite
from barloom.llm import arrays
from barloom.operators.ranking import top_rows
from barloom.sources.tables import materialize

# The components in a full shard, or block of queries: 65,536 vectors of 64 dimensions.
SHARD_COMPONENTS = 1 << 22
WAVE_GROWTH = 4

# The floor of a query that has fewer than k results so far.
NO_FLOOR = -math.inf

_HIT = ["query_id", "vec_id", "score"]
_ROWS_IN_CACHE = 1024

# Row numbers within a shard, and their scores.
Found = tuple[np.ndarray, np.ndarray]


class ShardIndex(Protocol):
    """An index over the rows of one matrix, which are in the order of their ids."""

    def search(
        self, query: np.ndarray, k: int, barred: np.ndarray, floor: float
    ) -> Found:
        """The best k rows but the barred ones, with scores. Any below the floor may be missed."""


class Extent(NamedTuple):
    """How many vectors a table has, the most components in one, and the greatest length."""

    rows: int
    width: int
    radius: float


def finite_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows in which nothing is null, NaN or infinite."""
    is_sound = F.forall(
        "embedding", lambda component: is_finite(component.cast("double"))
    )
    vectors = rows.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.where(F.col("vec_id").isNotNull() & is_sound)


def squared_length(vector: str = "embedding") -> Column:
    """The sum of the squared components, as a double."""
    return F.aggregate(
        vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )


def extent_of(vectors: DataFrame) -> Extent:
    """Measure a table of vectors in one pass."""
    rows, width, radius = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_length()))
    ).first()
    return Extent(rows, width or 1, radius or 1.0)


def to_matrix(
    vectors: pa.Table, width: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct ids and their vectors, padded with zeros. An id's least vector counts."""
    offsets, components = arrays.unpack_lists(vectors["embedding"].combine_chunks())
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = components.to_numpy()
    ids = vectors["vec_id"].to_numpy()
    distinct, first = np.unique(ids, return_index=True)
    if len(distinct) < len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))
        first = order[np.searchsorted(ids[order], distinct)]
    return distinct, matrix[first]


def best_rows(rows: np.ndarray, scores: np.ndarray, k: int) -> Found:
    """The k highest scores with their rows, highest first and ties to the smaller row."""
    if len(scores) > k:
        contending = scores >= np.partition(scores, -k)[-k]
        rows = rows[contending]
        scores = scores[contending]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


class Reranker:
    """Finds the best of some rows of a matrix by their exact inner products.

    Single precision, which moves half the bytes, first rules out the rows that fall short of the
    k-th by more than rounding could explain. The result is that of scoring every row exactly.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix, self._rough = matrix, _rough(matrix)
        # No component exceeds 1, so two products are off by less than this times the query's sum.
        self._rounding = 2 * (matrix.shape[1] + 4) * np.finfo(np.float32).eps

    def best(self, rows: np.ndarray, query: np.ndarray, k: int) -> Found:
        """The best k of the rows, highest first and ties to the smaller row, with their scores."""
        if len(rows) > k:
            direction = _rough(query)
            parts = (
                rows[first:][:_ROWS_IN_CACHE]
                for first in range(0, len(rows), _ROWS_IN_CACHE)
            )
            rough = np.concatenate(
                [self._rough.take(part, axis=0) @ direction for part in parts]
            )
            slack = self._rounding * np.abs(direction).sum()
            rows = rows[rough >= np.partition(rough, -k)[-k] - slack]
        # Unlike a BLAS product, this gives equal rows equal scores wherever they lie.
        return best_rows(
            rows, np.einsum("ij,j->i", self._matrix.take(rows, axis=0), query), k
        )


def _rough(values: np.ndarray) -> np.ndarray:
    return (values / (np.abs(values).max(initial=0) or 1)).astype(np.float32)


def search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    extents: tuple[Extent, Extent],
    build_index: Callable[[np.ndarray], ShardIndex],
    k: int,
    exclude_own: bool = True,
    dtype: type = np.float64,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's best k vectors."""
    if k < 1:
        raise ValueError("k must be at least 1")
    width = max(extent.width for extent in extents)
    n_blocks, n_shards = (
        math.ceil(one.rows * width / shard_components) or 1 for one in extents
    )
    # A full first wave keeps the cores busy with fewer copies of a small table.
    n_shards = max(n_shards, WAVE_GROWTH)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    score_type = "long" if np.issubdtype(dtype, np.integer) else "double"

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        ids, matrix = to_matrix(shard, width, dtype)
        index = build_index(matrix)
        floors = dict(zip(block["vec_id"].to_pylist(), block["floor"].to_pylist()))
        columns = [[ids[:0]], [ids[:0]], [np.zeros(0, dtype)]]
        for query_id, query in zip(*to_matrix(block, width, dtype)):
            own = np.arange(
                ids.searchsorted(query_id), ids.searchsorted(query_id, "right")
            )
            floor = NO_FLOOR if floors[query_id] is None else floors[query_id]
            rows, scores = index.search(
                query, k, own if exclude_own else own[:0], floor
            )
            for column, found in zip(
                columns, (np.full(len(rows), query_id), ids[rows], scores)
            ):
                column.append(found[scores >= floor])
        return pa.table(list(map(np.concatenate, columns)), names=_HIT)

    def visit(asking: DataFrame, wave: range) -> DataFrame:
        blocks = max(n_blocks, math.ceil(cores / len(wave)))
        cells = _cells(asking, blocks, vectors, n_shards, wave)
        return cells.applyInArrow(
            search, f"query_id long, vec_id long, score {score_type}"
        )

    def ranked(hits: DataFrame) -> DataFrame:
        return top_rows(hits, [F.desc("score"), "vec_id"], k, ["query_id"])

    first, *later = waves(n_shards)
    best = ranked(
        visit(queries.withColumn("floor", F.lit(None).cast(score_type)), first)
    )
    for wave in later:
        best = materialize(best)
        floors = (
            best.where(F.col("place") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        best = ranked(
            best.select(_HIT).union(visit(queries.join(floors, "vec_id", "left"), wave))
        )
    return best.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def waves(n_shards: int) -> Iterator[range]:
    """The shards of each wave. Every wave multiplies the number searched so far."""
    start, end = 0, WAVE_GROWTH
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * WAVE_GROWTH


def _cells(
    queries: DataFrame, n_blocks: int, vectors: DataFrame, n_shards: int, wave: range
) -> PandasCogroupedOps:
    """Bring each block of queries together with each shard of a wave, in a task of their own."""
    n_cells = n_blocks * len(wave)
    block, shard = (
        F.pmod(F.xxhash64("vec_id"), n).cast("int") for n in (n_blocks, n_shards)
    )

    def dealt(rows: DataFrame, cells: Column) -> GroupedData:
        # Queries are often rows of the same table; fresh columns keep the two sides apart.
        placed = rows.toDF(*rows.columns).withColumn("cell", F.explode(cells))
        return placed.repartitionById(n_cells, "cell").groupBy("cell")

    across = F.sequence(block * len(wave), (block + 1) * len(wave) - 1)
    down = F.sequence(shard - wave.start, F.lit(n_cells - 1), F.lit(len(wave)))
    in_wave = vectors.where(shard.between(wave[0], wave[-1]))
    return dealt(queries, across).cogroup(dealt(in_wave, down))
