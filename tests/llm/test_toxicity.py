"""Tests that toxic passages are detected at any position. All toxic words are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.llm import corpus, queries, segments
from barloom.llm.toxicity import drop_toxic, score_toxicity
from barloom.llm.toxicity_training import fit_toxicity
from tests.builders import collect_sorted_tuples
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    make_documents_df,
    generate_text,
    make_df,
    with_conflicting_columns,
)

TOXIC_WORDS = ["grubwit", "zonkface", "plimhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def find_max_scoring_spans(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring span (shortest on ties), then recurse to its left and right."""
    spans = [
        (a, b, sum(scores[a:b]))
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    if best[2] <= 0:
        return []
    return [
        *find_max_scoring_spans(scores, start, best[0]),
        best,
        *find_max_scoring_spans(scores, best[1], end),
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert segments.find_maximal_segments(np.array(scores)) == find_max_scoring_spans(
        scores, 0, len(scores)
    )


def test_chance_rate_predicts_segment_count_on_random_scores():
    clean_probs = np.array([0.003, 0.001, 0.996])
    toxic_probs = np.array([0.02, 0.03, 0.95])
    scores = np.log(toxic_probs / clean_probs)
    sampled_scores = np.random.default_rng(0).choice(scores, 3_000_000, p=clean_probs)
    observed = sum(
        segment.score >= 6 for segment in segments.find_maximal_segments(sampled_scores)
    )
    predicted = (
        segments.chance_rate(scores, clean_probs) * len(sampled_scores) * math.exp(-6)
    )
    assert predicted / 2 < observed < predicted * 2


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts, labels = [], []
    for doc_id in range(600):
        words = generate_text(80, doc_id).split()
        if is_toxic := doc_id % 6 == 0:
            inflected_word = f"vorx{rng.randrange(10_000)}"
            for toxic_word in (*rng.sample(TOXIC_WORDS, 2), inflected_word):
                words.insert(rng.randrange(80), toxic_word)
        texts.append(" ".join(words))
        labels.append((doc_id, int(is_toxic)))
    for doc_id in range(600, 700):
        texts.append(f"{texts[0]} bystander {doc_id}")
        labels.append((doc_id, 1))
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, None, ""]), "toxic example term"
    )
    edge_case_labels = [(None, 1), (1, None), (0, 0), (700, 1), (701, 1), (9999, 1)]
    return fit_toxicity(
        documents_df, make_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_learns_toxic_words_but_ignores_word_seen_only_in_near_duplicates(model):
    assert (set(model.words), set(model.stems)) == (set(TOXIC_WORDS), {"vorx"})
    assert model.neutral < 0


def test_locates_all_toxic_passages_in_long_text(model):
    first_passage = "Grubwit, é ZONKFACE plimhead"
    last_passage = "vorxian zonkface grubwit"
    text = f"🦜 {first_passage}! {LONG_TEXT} {last_passage}."
    clean_result, toxic_result = model.judge(pa.array([LONG_TEXT, text])).to_pylist()
    assert [text[span["start"] : span["end"]] for span in toxic_result["passages"]] == [
        first_passage,
        last_passage,
    ]
    assert clean_result["score"] < 0.1 and toxic_result["score"] > 0.9


def test_drop_toxic_removes_only_toxic_rows_and_preserves_columns(spark, model):
    texts = ["you grubwit zonkface", *EDGE_CASE_TEXTS]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "score verdict passages"
    )
    clean_df = drop_toxic(documents_df.union(documents_df), model)
    assert clean_df.columns == documents_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == sorted(
        [(n,) for n in range(1, len(texts))] * 2
    )
    [null_result] = samples.collect_by_doc_id(
        make_documents_df(spark, [None]), score_toxicity("text", model)
    )
    assert 0 < null_result["score"] < 0.1 and null_result["passages"] == []
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(n, 1) for n in range(300)]])
def test_predicts_non_toxic_when_labels_are_empty_or_single_class(spark, labels):
    documents_df = make_documents_df(spark, [generate_text(20, n) for n in range(300)])
    model = fit_toxicity(documents_df, make_df(spark, labels, LABELS_SCHEMA))
    assert model.judge(pa.array([generate_text(20)])).to_pylist()[0]["score"] < 0.5


def test_toxicity_query_is_accurate_on_holdout_without_label_leakage(
    spark, large_dir, tmp_path
):
    corpus.read_corpus_table(spark, large_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_holdout_label = F.when(corpus.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = corpus.read_corpus_table(spark, large_dir, "labels")
    labels_df.withColumn("toxic", flipped_holdout_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    predictions = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
    }
    assert len(predictions) == 10_000
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    outcomes = [
        (row["toxic"], predictions[row["doc_id"]].predicted)
        for row in samples.read_stored_rows(large_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert outcomes.count((0, 0)) >= 99 * outcomes.count((0, 1))
    assert outcomes.count((1, 1)) >= 9 * outcomes.count((1, 0)) and (1, 1) in outcomes
