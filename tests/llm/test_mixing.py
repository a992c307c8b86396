"""Tests that source mixing hits its targets exactly, interleaves evenly and is deterministic."""

import re
from collections import Counter

import numpy as np
import pytest

from barloom.llm import mixing, queries
from barloom.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_documents,
    mix_sources,
)
from tests.builders import to_sorted_pandas, collect_sorted_tuples
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    make_documents_df,
    generate_text,
    make_df,
    with_conflicting_columns,
)

SIZES_SCHEMA = "doc_id long, source string, size long"


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    expected = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    assert (
        samples.collect_by_doc_id(
            make_documents_df(spark, texts), mixing.word_count("text")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("total", "weights", "caps", "expected"),
    [
        (80, [5, 2, 1], [99, 99, 99], [50, 20, 10]),
        (80, [5, 2, 1], [20, 30, 99], [20, 30, 30]),
        (80, [5, 2, 1], [0, 10, 20], [0, 10, 20]),
        (80, [1, 0], [10, 99], [10, 0]),
    ],
)
def test_redistributes_excess_above_cap(total, weights, caps, expected):
    shares = allocate_capped_shares(
        total, np.array(weights, float), np.array(caps, float)
    )
    assert shares.tolist() == pytest.approx(expected)


def test_every_schedule_prefix_is_approximately_proportional(spark):
    counts = [6000, 0, 2999, 1, 1000]
    slots = to_sorted_pandas(mixing.build_source_schedule(spark, counts), "slot")
    assert slots.slot.tolist() == list(range(10_000))
    for source, count in enumerate(counts):
        source_mask = slots.source_no == source
        assert slots.block[source_mask].tolist() == list(range(count))
        assert (
            source_mask.cumsum() - (slots.slot + 1) * count / 10_000
        ).abs().max() < 5


def test_blocks_are_full_and_independent_of_partitioning(spark, setting):
    sources = ["hot", "hot", "rare", None]
    rows = [(n, sources[n % 4], 408 if n == 8 else n % 37) for n in range(400)]
    rows += [(None, "hot", 9), (900, "hot", None)]
    sizes_df = with_conflicting_columns(make_df(spark, rows, SIZES_SCHEMA), "slot")
    weights = {"hot": 1, "rare": 6, None: 1}
    config = MixConfig(1.2, block_tokens=16)
    mix = mix_sources(sizes_df, weights, config)
    pieces = to_sorted_pandas(mix.pieces, "slot", "position")
    documents = to_sorted_pandas(mix.documents)

    lengths_by_slot = pieces.groupby("slot").length
    assert (pieces.position == lengths_by_slot.cumsum() - pieces.length).all()
    assert lengths_by_slot.sum().max() == 16 and (lengths_by_slot.sum() < 16).sum() <= 3
    by_source = documents.groupby("source_no")
    assert by_source.taken.sum().tolist() == by_source.target.first().round().tolist()
    assert len(documents) == 402
    rare_documents = documents[documents.source == "rare"]
    assert (rare_documents.taken == 2 * rare_documents["size"]).all()
    epochs = (documents.taken / documents["size"]).groupby(documents.source_no)
    assert ((epochs.max() - epochs.min()) <= 1).all()

    setting("spark.sql.shuffle.partitions", 3)
    repartitioned_pieces_df = mix_sources(
        sizes_df.repartition(5), weights, config
    ).pieces
    assert to_sorted_pandas(repartitioned_pieces_df, "slot", "position").equals(pieces)


def test_source_mix_query_allocates_one_and_a_half_epochs_by_cyclic_weights(
    spark, medium_dir
):
    mix = to_sorted_pandas(queries.source_mix(spark, medium_dir), "doc_id")
    sources = mix.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert len(mix) == 1000 and (mix.taken <= 2 * mix["size"]).all()
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    assert ((sources.taken - sources.target).abs() <= 0.5).all()
    target_per_weight = sources.target / np.resize([5, 2, 1], len(sources))
    is_capped = sources.target == 2 * sources["size"]
    assert is_capped.any() and np.allclose(
        target_per_weight[~is_capped], target_per_weight.max()
    )


def test_mix_documents_upsamples_and_downsamples_whole_rows(spark):
    rows = [(n, generate_text(10, n), "common") for n in range(20)]
    rows += [(50, generate_text(10), None)] * 2 + [(None, generate_text(10, 1), None)]
    rows += [(60, None, None), (61, "", None), (62, generate_text(10), "unweighted")]
    documents_df = make_df(spark, rows, "doc_id long, text string, source string")
    documents_df = with_conflicting_columns(documents_df, "size copies row taken col")
    mixed_df = mix_documents(
        documents_df, {"common": 1, None: 9}, MixConfig(total_share=2 / 3)
    )
    assert mixed_df.columns == documents_df.columns
    id_counts = Counter(
        doc_id for doc_id, _ in collect_sorted_tuples(mixed_df, "doc_id", "row")
    )
    assert (id_counts.pop(50), id_counts.pop(None)) == (4, 2)
    assert list(id_counts.values()) == [1] * 10 and max(id_counts) < 20


def test_source_completes_an_epoch_before_repeating_documents(spark):
    rows = [(n, generate_text(10, n), "ab"[n % 2]) for n in range(40)]
    documents_df = make_df(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(1)
    mixed_rows = mix_documents(
        documents_df, {"a": 1, "b": 1}, MixConfig(2, block_tokens=10)
    ).collect()
    source_a_ids = [row.doc_id for row in mixed_rows if row.source == "a"]
    assert (
        sorted(source_a_ids[:20]) == sorted(source_a_ids[20:]) == list(range(0, 40, 2))
    )
    assert 8 <= [row.source for row in mixed_rows[:20]].count("a") <= 12


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(make_df(spark, [], SIZES_SCHEMA), {})
    assert mix.pieces.isEmpty() and mix.documents.isEmpty()
