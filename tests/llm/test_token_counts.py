"""Tests that trie-based token counts match a reference per-word Viterbi implementation."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from barloom.llm import corpus, queries
from barloom.llm.token_counts import (
    UNKNOWN_PENALTY,
    TrieTokenCounter,
    count_tokens,
    get_unigram_scores,
)
from barloom.llm.vocabulary import WORD_BOUNDARY_MARKER, get_vocabulary_path
from tests.builders import collect_sorted_tuples
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    collect_by_doc_id,
    make_documents_df,
)


def viterbi_count(
    word: str, scores: dict, unknown_score: float, byte_fallback: bool = True
) -> int:
    paths = [(0.0, 0, False)]
    for end in range(1, len(word) + 1):
        candidates = [
            (paths[start][0] + scores[word[start:end]], paths[start][1] + 1, False)
            for start in range(max(0, end - 16), end)
            if word[start:end] in scores
        ]
        score, count, was_unknown = paths[-1]
        n_fallback_tokens = (
            len(word[end - 1].encode()) if byte_fallback else not was_unknown
        )
        paths.append(
            max(
                [*candidates, (score + unknown_score, count + n_fallback_tokens, True)],
                key=lambda p: p[0],
            )
        )
    return paths[-1][1]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_vocabulary_path(corpus.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def plain_counts(library):
    scores = get_unigram_scores(library)
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def count_words_and_tokens(text: str | None) -> tuple[int, int]:
        words = re.findall(
            f"{WORD_BOUNDARY_MARKER}+[^{WORD_BOUNDARY_MARKER}]*",
            library.normalize(text or ""),
        )
        counts = {
            word: viterbi_count(word, scores, unknown_score) for word in set(words)
        }
        return len(words), sum(map(counts.get, words))

    return count_words_and_tokens


def test_prefers_most_likely_segmentation_over_greedy_match():
    counter = TrieTokenCounter(
        {"a": -3, "b": -3, "c": -3, "d": -9, "e": -9, "abc": -1, "bcde": -2}
    )
    assert counter.count(["abcde", "abc", "abcd", "", "aé"]).tolist() == [2, 1, 2, 0, 3]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
    ),
    st.lists(st.text("abé🦜", max_size=12)),
    st.booleans(),
    st.integers(0, 3),
)
def test_matches_viterbi_with_tied_scores_and_unknown_characters(
    scores, words, byte_fallback, path_threshold
):
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    expected = [
        viterbi_count(word, scores, unknown_score, byte_fallback) for word in words
    ]
    assert (
        TrieTokenCounter(scores, byte_fallback, path_threshold).count(words).tolist()
        == expected
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_model_counts_match_sentencepiece(spark, tmp_path, byte_fallback):
    rng = random.Random(4)
    chars = (
        samples.generate_text(300).replace(" ", WORD_BOUNDARY_MARKER).replace("ñ", "")
    )
    pieces = {
        chars[i : i + 1 + i % 4].rstrip(WORD_BOUNDARY_MARKER) or WORD_BOUNDARY_MARKER
        for i in range(900)
    }
    scores = {
        piece: rng.uniform(-9, -2)
        for piece in sorted(pieces)
        if WORD_BOUNDARY_MARKER not in piece[1:]
    }
    (tmp_path / "made-up.model").write_bytes(
        samples.build_sentencepiece_model(scores, False, byte_fallback)
    )
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(samples.generate_text(40, seed) for seed in range(30)),
    ]
    expected = SentencePieceProcessor(model_file=f"{tmp_path}/made-up.model").encode(
        texts
    )
    n_tokens_col = count_tokens("text", f"{tmp_path}/made-up.model")["n_tokens"]
    assert collect_by_doc_id(make_documents_df(spark, texts), n_tokens_col) == list(
        map(len, expected)
    )


def test_handles_edge_case_duplicate_and_long_texts(spark, plain_counts):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "a" * 100_000, *EDGE_CASE_TEXTS]
    documents_df = samples.with_conflicting_columns(
        make_documents_df(spark, texts), "n_tokens counts"
    )
    counts_col = count_tokens(
        "text", get_vocabulary_path(corpus.SENTENCEPIECE_MODEL_FILE)
    )
    actual = [
        tuple(row.values()) for row in collect_by_doc_id(documents_df, counts_col)
    ]
    assert actual == list(map(plain_counts, texts))
    assert collect_by_doc_id(
        make_documents_df(spark, [None]), counts_col["n_tokens"]
    ) == [0]
    assert collect_by_doc_id(make_documents_df(spark, []), counts_col) == []


def test_token_counts_query_matches_viterbi_and_approximates_encoder(
    spark, small_dir, plain_counts, library
):
    documents = samples.read_stored_rows(small_dir, "documents")
    actual = collect_sorted_tuples(queries.token_counts(spark, small_dir))
    assert actual == [(row["doc_id"], *plain_counts(row["text"])) for row in documents]
    n_encoder_tokens = sum(len(library.encode(row["text"])) for row in documents)
    assert sum(row[2] for row in actual) == pytest.approx(n_encoder_tokens, rel=0.05)
