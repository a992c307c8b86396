"""Detect toxic passages and documents using maximum-scoring segment search.

Each token is scored by its log-odds of occurring in toxic versus clean text. A linear scan finds
all maximal segments, and their extreme value distribution gives the significance of each one for a
text of that length. This detects a short toxic passage inside a long clean text without flagging
texts merely for being long.
"""

import math
import unicodedata
from collections.abc import Mapping
from dataclasses import astuple, dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import MapType

from barloom.functions.scalar import ColumnOrName
from barloom.llm import arrays, segments
from barloom.llm.workers import broadcast_factory
from barloom.schemas import DOUBLE, STRING, VECTOR, build_schema
from barloom.sources.tables import create_local_table, read_validated_table, write_table

STEM_LENGTHS = range(4, 9)

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "e_value": pa.float64(),
    }
)
_TOXICITY_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)
_MODEL_SCHEMA = build_schema(
    words=MapType(STRING, DOUBLE),
    stems=MapType(STRING, DOUBLE),
    neutral=DOUBLE,
    chance_rate=DOUBLE,
    max_e_value=DOUBLE,
    calibration=VECTOR,
)


class Tokens(NamedTuple):
    """The tokens of a batch of texts: lowercased runs of letters, digits and combining marks."""

    words: pa.Array
    word_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_offsets: np.ndarray

    @property
    def text_no(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(
            np.arange(len(self.text_offsets) - 1), np.diff(self.text_offsets)
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Return the distinct ``words``, plus each token's word index and code point span in its text."""
    contents = arrays.to_list(texts)
    text_starts = arrays.lengths_to_offsets(
        np.fromiter(map(len, contents), np.int64) + 1
    )
    code_points = np.frombuffer(" ".join([*contents, ""]).encode("utf-32-le"), "<u4")
    char_map = np.bincount(code_points).astype("<u4")
    for code_point in np.flatnonzero(char_map):
        is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
        char_map[code_point] = ord(chr(code_point).lower()[0] if is_word_char else " ")
    normalized = char_map[code_points]

    starts, ends = (
        np.flatnonzero(np.diff(normalized != ord(" "), prepend=False)).reshape(-1, 2).T
    )
    joined_text = pa.array(
        [normalized.tobytes().decode("utf-32-le").strip()], pa.large_string()
    )
    words = pc.dictionary_encode(
        pc.ascii_split_whitespace(joined_text).flatten()[: len(starts)]
    )
    offsets = np.searchsorted(starts, text_starts)
    shift = np.repeat(text_starts[:-1], np.diff(offsets))
    return Tokens(
        words.dictionary,
        words.indices.to_numpy(),
        starts - shift,
        ends - shift,
        offsets,
    )


def find_stem_indices(words: pa.Array, stems: pa.Array) -> pa.Array:
    """Return the index of the longest stem that is a prefix of each word, or null if none is."""
    prefixes = (
        pc.utf8_slice_codeunits(words, 0, length) for length in reversed(STEM_LENGTHS)
    )
    return pc.coalesce(*(pc.index_in(prefix, stems) for prefix in prefixes))


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds and calibration parameters; see ``toxicity_training.fit_toxicity``.

    A token's score is looked up by word, falling back to its stem and then to ``neutral``. A
    passage is significant if at most ``max_e_value`` such passages are expected by chance in a
    clean text of the same length. ``calibration`` holds the intercept and slope that map
    ``ln(1 + evidence)`` to log-odds.
    """

    words: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)
    neutral: float = 0.0
    chance_rate: float = 1.0
    max_e_value: float = 0.05
    calibration: tuple[float, float] = (-3.0, 2.5)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity ``score``, ``evidence`` and ``passages`` for each text."""
        tokens = tokenize(texts)
        scores = self._word_scores(tokens.words)[tokens.word_no]
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for text_idx in np.unique(tokens.text_no[scores > 0]):
            token_slice = slice(*tokens.text_offsets[text_idx : text_idx + 2])
            evidence[text_idx], passages[text_idx] = self._scan(
                scores[token_slice], tokens.start[token_slice], tokens.end[token_slice]
            )
        intercept, slope = self.calibration
        probability = np.exp(-np.logaddexp(0, -intercept - slope * np.log1p(evidence)))
        columns = [probability, evidence, pa.array(passages, pa.list_(_PASSAGE_TYPE))]
        return pa.StructArray.from_arrays(columns, fields=list(_TOXICITY_RESULT_TYPE))

    @cached_property
    def _lookups(self) -> list[tuple[pa.Array, pa.Array]]:
        return [
            (
                pa.array(scores, pa.large_string()),
                pa.array(scores.values(), pa.float64()),
            )
            for scores in (self.words, self.stems)
        ]

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        (known_words, word_scores), (stems, stem_scores) = self._lookups
        by_word = word_scores.take(pc.index_in(words, known_words))
        by_stem = stem_scores.take(find_stem_indices(words, stems))
        return pc.coalesce(by_word, by_stem, self.neutral).to_numpy()

    def _scan(
        self, scores: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[float, list]:
        """Return the total surprisal of the significant passages, and the passages themselves.

        If no passage is significant, the surprisal is that of the highest-scoring segment.
        """
        candidates = segments.find_maximal_segments(scores)
        log_search_space = math.log(self.chance_rate * len(scores))
        min_score = log_search_space - math.log(self.max_e_value)
        significant = [segment for segment in candidates if segment.score >= min_score]
        selected = significant or [max(candidates, key=lambda segment: segment.score)]
        passages = [
            (
                starts[start_idx],
                ends[end_idx - 1],
                score,
                math.exp(log_search_space - score),
            )
            for start_idx, end_idx, score in significant
        ]
        return (
            sum(
                segments.surprisal(log_search_space - segment.score)
                for segment in selected
            ),
            passages,
        )


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> DataFrame:
    """Write a model as a single-row table."""
    return write_table(create_local_table(spark, [astuple(model)], _MODEL_SCHEMA), path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_model``."""
    *parameters, calibration = read_validated_table(spark, path, _MODEL_SCHEMA).first()
    return ToxicityModel(*parameters, tuple(calibration))


def score_toxicity(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return a struct column with the toxicity results for a text.

    ``score`` is the probability that the text is toxic, and ``evidence`` is the sum of ``-ln p``
    over its passages. ``passages`` lists each significant passage with its code point range from
    ``start`` to ``end`` (exclusive), its ``score`` and its ``e_value``.

    Null and empty texts have no passages and get the lowest score. Identical texts get identical
    scores. As a column expression, it is unaffected by other columns, duplicate rows and empty
    DataFrames.
    """
    get_model = broadcast_factory(lambda: model)
    result_type = from_arrow_type(_TOXICITY_RESULT_TYPE).simpleString()
    return arrays.map_texts(lambda texts: get_model().judge(texts), text, result_type)


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return documents_df.where(score_toxicity("text", model)["score"] < threshold)
