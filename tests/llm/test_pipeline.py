"""Tests that each pipeline stage processes the full output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from barloom.llm import corpus
from barloom.sources.tables import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    make_df,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def ids_after(spark, medium_dir) -> dict[str, Counter]:
    """Return ``doc_id`` counts after each stage, for stored documents plus synthetic edge cases."""
    edge_cases = [
        (-1 - n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases += [(-100, generate_text(5000), "xx", "src0", 1)] * 2
    edge_cases += [
        (-99, generate_text(5000) + " more", "xx", "src1", 1),
        (None, generate_text(9, 1), None, None, 0),
    ]
    documents_df = corpus.read_corpus_table(spark, medium_dir, "documents").union(
        make_df(spark, edge_cases, DOCUMENTS_SCHEMA)
    )
    documents_df = with_conflicting_columns(
        documents_df, "score fingerprint size row pieces ids"
    ).coalesce(2)
    id_counts_by_stage = {}
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, medium_dir))
        id_counts_by_stage[name] = Counter(
            documents_df.select("doc_id").toArrow()["doc_id"].to_pylist()
        )
    return id_counts_by_stage


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(ids_after, medium_dir):
    labels = read_stored_rows(medium_dir, "labels")
    assert all(
        row["doc_id"] in ids_after["toxicity"] for row in labels if not row["toxic"]
    )
    # Check English only: this dataset has very few toxic examples in each other language.
    english_ids = {
        row["doc_id"]
        for row in read_stored_rows(medium_dir, "documents")
        if row["lang"] == "en"
    }
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]} & english_ids
    assert len(toxic_ids & set(ids_after["toxicity"])) <= len(toxic_ids) / 10
    assert (ids_after["toxicity"][-100], ids_after["toxicity"][-1]) == (2, 1)


def test_dedup_stage_keeps_one_document_per_duplicate_group(ids_after):
    deduped_counts = ids_after["simhash_near_dedup"]
    assert deduped_counts < ids_after["toxicity"] and max(deduped_counts.values()) == 1
    assert (deduped_counts[-100], deduped_counts[-99], deduped_counts[None]) == (
        1,
        0,
        1,
    )


def test_mix_samples_documents_at_most_twice_and_all_are_encoded(ids_after):
    mixed_counts = ids_after["source_mix"]
    deduped_counts = ids_after["simhash_near_dedup"]
    assert {mixed_counts[doc_id] for doc_id in deduped_counts} == {0, 1, 2} and set(
        mixed_counts
    ) < set(deduped_counts)
    assert ids_after["sentencepiece"] == mixed_counts


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
