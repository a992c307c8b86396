"""Count tokens under a unigram vocabulary, using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens of a
batch are therefore inserted into a trie, each node's forward score is computed once for all
pre-tokens that share its prefix, and a pre-token's terminal node holds its token count. Token ids
are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from barloom.functions.scalar import ColumnOrName
from barloom.llm import arrays, vocabulary, workers

# An out-of-vocabulary character scores this much lower than the rarest piece.
UNKNOWN_PENALTY = 10.0

# A trie edge is encoded as a single integer: parent node * _NUM_CODE_POINTS + code point.
_NUM_CODE_POINTS = 0x110000


def count_tokens(text: ColumnOrName, model_path: str) -> Column:
    """Return a struct of ``n_pre_tokens`` and ``n_tokens`` for a text's most likely segmentation.

    Both counts are 0 for a null or empty text. Ties go to the segmentation with the longest last
    piece. As a column expression, it is unaffected by other columns, duplicate rows and empty
    DataFrames. See ``get_unigram_scores`` for the supported models.
    """
    get_counter = workers.broadcast_file_factory(model_path, _TextTokenCounter)
    result_type = "struct<n_pre_tokens: long, n_tokens: long>"
    return arrays.map_texts(lambda texts: get_counter().count(texts), text, result_type)


def get_unigram_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of every normal piece in a SentencePiece model.

    A unigram model stores these directly. A BPE model stores only integer ranks, which are
    converted to probabilities using Zipf's law; token counts then approximate its encoder's.
    """
    pieces = vocabulary.get_normal_pieces(processor)
    scores = {
        piece: processor.get_score(piece_id) for piece, piece_id in pieces.items()
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


class _PrefixMatches(NamedTuple):
    """Piece prefixes that end at a node, with the score and token count preceding each one."""

    prefix: np.ndarray
    score: np.ndarray
    count: np.ndarray


class _TrieLevel(NamedTuple):
    """The trie nodes at one depth. Each node's matches are ordered from longest to empty."""

    score: np.ndarray
    count: np.ndarray
    ends_unknown: np.ndarray
    match_offsets: np.ndarray
    matches: _PrefixMatches

    @classmethod
    def root(cls) -> _TrieLevel:
        score, zero = np.zeros(1), np.zeros(1, np.int64)
        return cls(
            score,
            zero,
            np.zeros(1, bool),
            np.arange(2),
            _PrefixMatches(zero, score, zero),
        )


class TrieTokenCounter:
    """Counts the pieces in pre-tokens by traversing their trie one level at a time.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it, a
    run of unknown characters counts as one token. Once at most ``scalar_threshold`` words remain,
    vectorization is no longer worth its overhead and each word is finished in a scalar loop.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = True,
        scalar_threshold: int = 16,
    ) -> None:
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        )
        prefix_ids = {prefix: idx for idx, prefix in enumerate(prefixes)}
        edges = [
            prefix_ids[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        self._edges = np.sort(edges)
        self._edge_targets = np.argsort(edges) + 1
        self._prefixes = prefixes
        self._score_of = {prefix: scores.get(prefix, -math.inf) for prefix in prefixes}
        self._scores = np.array(list(self._score_of.values()))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._few_paths = scalar_threshold

    def count(self, words: list[str]) -> np.ndarray:
        """Return the number of pieces in each word's most likely segmentation."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        terminal_counts = np.zeros(len(words), np.int64)
        active_words = np.flatnonzero(np.diff(offsets))
        nodes = np.zeros(len(active_words), np.int64)
        level, depth = _TrieLevel.root(), 0
        while len(active_words) > self._few_paths:
            edge_keys = (
                nodes * _NUM_CODE_POINTS + code_points[offsets[active_words] + depth]
            )
            edges, nodes = np.unique(edge_keys, return_inverse=True)
            level = self._next_level(level, *np.divmod(edges, _NUM_CODE_POINTS))
            depth = depth + 1
            finished = offsets[active_words] + depth == offsets[active_words + 1]
            terminal_counts[active_words[finished]] = level.count[nodes[finished]]
            active_words = active_words[~finished]
            nodes = nodes[~finished]
        for word_idx, node in zip(active_words, nodes):
            terminal_counts[word_idx] = self._follow(
                level, node, words[word_idx][depth:]
            )
        return terminal_counts

    def _next_level(
        self, level: _TrieLevel, parents: np.ndarray, code_points: np.ndarray
    ) -> _TrieLevel:
        """Extend the parents' prefix matches by each child's character and pick the best piece."""
        n_matches = np.diff(level.match_offsets)[parents]
        match_idx = arrays.ranges(level.match_offsets[parents], n_matches)
        edge_keys = level.matches.prefix[match_idx] * _NUM_CODE_POINTS + np.repeat(
            code_points, n_matches
        )
        edge_idx = np.searchsorted(self._edges, edge_keys).clip(
            max=len(self._edges) - 1
        )
        has_edge = self._edges[edge_idx] == edge_keys
        nodes = np.repeat(np.arange(len(parents)), n_matches)[has_edge]
        match_idx = match_idx[has_edge]
        matches = _PrefixMatches(
            self._edge_targets[edge_idx[has_edge]],
            level.matches.score[match_idx],
            level.matches.count[match_idx],
        )

        if self._byte_fallback:
            unknown_tokens = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, "right"
            )
        else:
            unknown_tokens = ~level.ends_unknown[parents]
        score = level.score[parents] + self._unknown_score
        count = level.count[parents] + unknown_tokens
        candidate_scores = matches.score + self._scores[matches.prefix]
        np.maximum.at(score, nodes, candidate_scores)
        best = np.flatnonzero(candidate_scores == score[nodes])
        best = best[np.diff(nodes[best], prepend=-1) != 0]
        count[nodes[best]] = matches.count[best] + 1
        ends_unknown = np.ones(len(parents), bool)
        ends_unknown[nodes[best]] = False

        matches_per_node = np.bincount(nodes, minlength=len(parents))
        with_empty_prefix = map(
            np.insert, matches, [np.cumsum(matches_per_node)] * 3, (0, score, count)
        )
        offsets = arrays.lengths_to_offsets(matches_per_node + 1)
        return _TrieLevel(
            score, count, ends_unknown, offsets, _PrefixMatches(*with_empty_prefix)
        )

    def _follow(self, level: _TrieLevel, node: int, suffix: str) -> int:
        """Return a word's token count by consuming its remaining ``suffix`` from ``node``."""
        node_slice = slice(*level.match_offsets[node : node + 2])
        raw_matches = zip(*(column[node_slice].tolist() for column in level.matches))
        matches = [
            (self._prefixes[prefix], score, count)
            for prefix, score, count in raw_matches
        ]
        (_, score, count), ends_unknown = matches[-1], level.ends_unknown[node]
        for char in suffix:
            count += len(char.encode()) if self._byte_fallback else not ends_unknown
            score, ends_unknown = score + self._unknown_score, True
            extended = ((prefix + char, *prev_state) for prefix, *prev_state in matches)
            matches = [match for match in extended if match[0] in self._score_of]
            for prefix, prev_score, prev_count in reversed(matches):
                if (candidate_score := prev_score + self._score_of[prefix]) >= score:
                    score, count, ends_unknown = candidate_score, prev_count + 1, False
            matches.append(("", score, count))
        return count


class _TextTokenCounter:
    def __init__(self, model: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        scores = get_unigram_scores(processor)
        self._joins_words = vocabulary.has_cross_word_pieces(scores)
        self._trie = TrieTokenCounter(
            scores, processor.is_byte(processor.piece_to_id("<0x00>"))
        )

    def count(self, texts: pa.Array) -> pa.Array:
        normalized = self._library.normalize(arrays.to_list(texts))
        offsets, words = arrays.unpack_lists(
            vocabulary.pre_tokenize(normalized, self._joins_words)
        )
        words = pc.dictionary_encode(words)
        counts = self._trie.count(arrays.to_list(words.dictionary))[
            words.indices.to_numpy()
        ]
        columns = [np.diff(offsets), arrays.sum_segments(counts, offsets)]
        return pa.StructArray.from_arrays(columns, ["n_pre_tokens", "n_tokens"])
