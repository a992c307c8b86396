"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each dimension has a list of rows sorted by that component. A query scans all lists, highest
contribution first, and scores every row it encounters. The components at the current depth give
an upper bound on the score of any unseen row, so the scan stops once that bound falls below the
k-th best score from either this shard or previously searched shards.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import vector_search
from barloom.llm.vector_search import SHARD_COMPONENTS, SearchResult, Reranker

# Below this squared norm, the inner product of any two vectors fits in 64 bits.
MAX_SQUARED_NORM = 9.2e18


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: float = 256,
    exclude_own: bool = True,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's top k inner products, after quantizing each x to ``floor(scale * x)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and an integer ``score``. Ties are broken by the
    smaller id, and ``exclude_own`` excludes each query's own id from its results.

    A row is dropped if its id or vector is null, if a component is null or non-finite, or if its
    norm is large enough that a score could overflow. Short and empty vectors are treated as
    zero-padded. Rows are deduplicated by id, keeping the smallest vector. If either input is
    empty, the result is empty.
    """
    quantized_dfs = [_quantize_vectors(df, scale) for df in (queries, vectors)]
    extents = tuple(map(vector_search.extent_of, quantized_dfs))
    return vector_search.search_shards(
        *quantized_dfs,
        extents,
        SortedListIndex,
        k,
        exclude_own,
        np.int64,
        shard_components
    )


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    quantized_col = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)
    )
    quantized_df = vector_search.filter_finite_vectors(df).withColumn(
        "embedding", quantized_col
    )
    return quantized_df.filter(vector_search.squared_norm() < MAX_SQUARED_NORM)


class SortedListIndex:
    """An index over the rows of an integer matrix, with one sorted list per dimension."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix = matrix
        self._reranker = Reranker(matrix)
        ascending = np.argsort(np.ascontiguousarray(matrix.T), axis=1)
        # Ascending lists for negative query weights, then descending lists for positive ones.
        self._lists = np.concatenate([ascending, ascending[:, ::-1]])
        self.rows_scored = 0

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray, min_score: float
    ) -> SearchResult:
        """Return the top k non-excluded rows and scores. Rows below ``min_score`` may be missed."""
        n_rows, n_dims = self._matrix.shape
        unseen = np.ones(n_rows, bool)
        unseen[excluded] = False
        nonzero_dims = np.flatnonzero(query)
        if not len(nonzero_dims):
            rows = np.flatnonzero(unseen)[:k]
            return rows, np.zeros_like(rows)

        weights = query[nonzero_dims].tolist()
        list_indices = nonzero_dims + n_dims * (query[nonzero_dims] > 0)
        rows = scores = np.zeros(0, np.int64)
        depth = 0
        while unseen.any():
            scanned = self._lists[list_indices, depth : 2 * depth + k]
            depth += scanned.shape[1]
            was_unseen = unseen.copy()
            unseen[scanned.ravel()] = False
            new_rows = np.flatnonzero(was_unseen ^ unseen)
            self.rows_scored += len(new_rows)
            rows, scores = self._reranker.best(
                np.concatenate([rows, new_rows]), query, k
            )
            # The bound combines components from different rows, so it may not fit in 64 bits.
            upper_bound = math.sumprod(
                self._matrix[scanned[:, -1], nonzero_dims].tolist(), weights
            )
            # Compare strictly: an unseen row equal to the k-th score could win the id tie-break.
            if upper_bound < min_score or (
                len(rows) == k and upper_bound < int(scores[-1])
            ):
                break
        return rows, scores
