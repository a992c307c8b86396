"""Train a token-level toxicity model from document-level labels."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barloom.llm import arrays, segments
from barloom.llm.toxicity import (
    STEM_LENGTHS,
    ToxicityModel,
    find_stem_indices,
    tokenize,
    score_toxicity,
)
from barloom.sources.tables import materialize

_NUM_MINHASHES = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and priors for training.

    At most ``max_examples`` labelled documents are sampled by id hash, and one in
    ``calibration_every`` of them is held out for calibration. The model keeps the ``max_terms``
    most significant words and up to as many stems. These limits bound all data that is collected
    or broadcast. A term is tested only if it occurs in at least ``min_documents`` documents. The
    Dirichlet prior adds ``prior_count`` pseudo-counts per term, split in proportion to the class
    sizes so that the prior log-odds are 0.
    """

    max_examples: int = 200_000
    calibration_every: int = 10
    max_terms: int = 100_000
    min_documents: int = 4
    prior_count: float = 1.0
    min_log_odds: float = 1.0
    seed: int = 42


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic`` as 0 or 1).

    A word gets its own score if it is significantly overrepresented in toxic documents, after
    correcting for multiple testing. The remaining words are retested by stem, and all others
    share one slightly negative score. Terms count once per document and near-duplicate documents
    are removed, so that repetition cannot make a benign word look toxic.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Without
    examples of both classes the model flags nothing as toxic. Other columns are never read.
    """
    examples = _deduplicate_examples(_sample_examples(documents, labels, config))
    is_holdout = (
        F.pmod(F.xxhash64(F.lit(config.seed), "text"), config.calibration_every) == 0
    )
    model = _fit_token_model(examples.filter(~is_holdout), config)
    if not model.words and not model.stems:
        return model
    scored = examples.filter(is_holdout).select(
        score_toxicity("text", model)["evidence"], "toxic"
    )
    evidence, toxic = np.array(sorted(scored.collect()), float).reshape(-1, 2).T
    return replace(
        model,
        calibration=_fit_logistic_regression(
            np.log1p(evidence), toxic, model.calibration
        ),
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    id_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    # Downsample first so the single-task sort and limit sees only a few times max_examples rows.
    valid_labels = valid_labels.filter(
        F.pmod(id_hash, max(1, valid_labels.count() // (2 * config.max_examples))) == 0
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(id_hash, "doc_id").limit(config.max_examples)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.filter(F.col("text") != "").withColumn(
        "text", F.make_valid_utf8("text")
    )
    return materialize(texts.withColumn("example", F.monotonically_increasing_id()))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share an id or a MinHash value with an earlier one of the same class."""
    minhashes = arrays.map_texts(_compute_minhashes, "text", "array<long>")
    dedup_keys = F.explode(F.array_append(minhashes, F.xxhash64("doc_id"))).alias(
        "mark"
    )
    member = F.struct("doc_id", "example").alias("member")
    keyed = examples.select(member, "toxic", dedup_keys)
    first_per_key = keyed.groupBy("toxic", "mark").agg(F.min("member").alias("member"))
    first_counts = first_per_key.groupBy("member.example").count()
    unique_ids = materialize(
        first_counts.filter(F.col("count") > _NUM_MINHASHES).select("example")
    )
    return examples.join(F.broadcast(unique_ids), "example", "left_semi")


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature over word trigrams. Near-duplicates share values."""
    tokens = tokenize(texts)
    words = arrays.to_list(tokens.words.cast(pa.large_binary()))
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64)[
        tokens.word_no
    ]
    coefficients = np.random.default_rng(0).integers(
        1 << 63, size=(_NUM_MINHASHES, 3), dtype=np.uint64
    )
    signatures = []
    for token_hashes in np.split(hashes, tokens.text_offsets[1:-1]):
        padded = np.append(
            token_hashes, np.ones(max(0, 3 - len(token_hashes)), np.uint64)
        )
        shingles = np.stack([padded[:-2], padded[1:-1], padded[2:]])
        signatures.append(((coefficients | 1) @ shingles).min(axis=1).view(np.int64))
    return pa.array(signatures, pa.list_(pa.int64()))


def _fit_token_model(examples: DataFrame, config: TrainingConfig) -> ToxicityModel:
    word_counts = _count_terms(examples, lambda words: words)
    has_min_support = F.col("toxic") + F.col("clean") >= config.min_documents
    n_tests, *class_totals = word_counts.agg(
        F.count_if(has_min_support), *_label_count_aggregates()
    ).first()
    if not n_tests or not all(class_totals):
        return ToxicityModel()

    def select_significant(counts: DataFrame, n_tests: int) -> list[Row]:
        return _select_toxic_terms(
            counts.filter(has_min_support), class_totals, n_tests, config
        )

    def to_term_array(rows: list[Row]) -> pa.Array:
        return pa.array([row.term for row in rows], pa.large_string())

    words = select_significant(word_counts, n_tests)
    # These sums count a document once per word, so they only yield candidates for an exact recount.
    if stems := select_significant(_aggregate_by_stem(word_counts), n_tests):
        pruned_stems = to_term_array(_prune_redundant_stems(stems))
        to_stems = partial(
            _stem_unknown_words, known=to_term_array(words), stems=pruned_stems
        )
        # Pruning keeps the purest candidates, so the multiple-testing correction counts them all.
        stems = select_significant(_count_terms(examples, to_stems), len(stems))

    counts = np.array([(row.toxic, row.clean) for row in words + stems], float).reshape(
        -1, 2
    )
    counts = np.vstack([counts, class_totals - counts.sum(axis=0)])
    smoothed = counts + config.prior_count * np.array(class_totals) / sum(class_totals)
    toxic_probs, clean_probs = (smoothed / smoothed.sum(axis=0)).T
    scores = np.log(toxic_probs / clean_probs).tolist()
    return ToxicityModel(
        words={row.term: score for row, score in zip(words, scores)},
        stems={row.term: score for row, score in zip(stems, scores[len(words) :])},
        neutral=scores[-1],
        chance_rate=segments.chance_rate(scores, clean_probs),
    )


def _aggregate_by_stem(word_counts: DataFrame) -> DataFrame:
    prefixes = F.array_distinct(
        F.array(*(F.left("term", F.lit(n)) for n in STEM_LENGTHS))
    )
    stemmable_words = word_counts.filter(F.length("term") >= min(STEM_LENGTHS))
    return (
        stemmable_words.withColumn("term", F.explode(prefixes))
        .groupBy("term")
        .agg(*_label_count_aggregates())
    )


def _prune_redundant_stems(stems: list[Row]) -> list[Row]:
    """Keep only stems purer than their prefixes, since a prefix also covers unseen word forms."""
    purity = {row.term: row.toxic / (row.clean + 1) for row in stems}
    return [
        row
        for row in stems
        if all(
            purity[row.term] > purity.get(row.term[:end], 0)
            for end in range(len(row.term))
        )
    ]


def _stem_unknown_words(words: pa.Array, known: pa.Array, stems: pa.Array) -> pa.Array:
    return pc.if_else(
        pc.is_in(words, known), None, stems.take(find_stem_indices(words, stems))
    )


def _label_count_aggregates() -> list[Column]:
    return [F.sum(label).alias(label) for label in ("toxic", "clean")]


def _count_terms(
    examples: DataFrame, term_of: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return the document frequency of each ``term`` in ``toxic`` and ``clean`` examples."""
    partial_counts = examples.select("text", "toxic").mapInArrow(
        partial(_count_terms_in_batches, term_of=term_of),
        "term string, toxic long, clean long",
    )
    return materialize(partial_counts.groupBy("term").agg(*_label_count_aggregates()))


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch], term_of: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.iter_slices(arrays.unpack_bytes(batch["text"])[0]):
            tokens = tokenize(batch["text"][row_slice])
            terms = pc.dictionary_encode(term_of(tokens.words), null_encoding="encode")
            n_terms = len(terms.dictionary)
            occurrences = (
                tokens.text_no * n_terms + terms.indices.to_numpy()[tokens.word_no]
            )
            occurrences.sort()
            text_idx, term_idx = np.divmod(
                occurrences[np.diff(occurrences, prepend=-1) > 0], n_terms
            )
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                text_idx
            ]
            counts = {
                "term": terms.dictionary.cast(pa.string()),
                "toxic": np.bincount(term_idx[is_toxic], minlength=n_terms),
                "clean": np.bincount(term_idx[~is_toxic], minlength=n_terms),
            }
            yield pa.record_batch(counts).drop_null()


def _select_toxic_terms(
    counts: DataFrame, class_totals: list[int], n_tests: int, config: TrainingConfig
) -> list[Row]:
    """Return toxic terms whose likelihood ratio against the null hypothesis exceeds ``n_tests``."""
    toxic, clean = F.col("toxic"), F.col("clean")
    log_ratio = sum(
        F.when(
            observed > 0,
            observed * F.log(observed / (toxic + clean) * (sum(class_totals) / total)),
        ).otherwise(0)
        for observed, total in zip((toxic, clean), class_totals)
    )
    exceeds_min_odds = (
        toxic / class_totals[0]
        > math.exp(config.min_log_odds) * clean / class_totals[1]
    )
    significant = counts.filter(exceeds_min_odds & (log_ratio > math.log(n_tests)))
    return (
        significant.orderBy(log_ratio.desc(), "term").limit(config.max_terms).collect()
    )


def _fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, prior: tuple[float, float]
) -> tuple[float, float]:
    """Fit intercept and slope with a unit-variance Gaussian prior, which handles separable data."""
    design_matrix = np.column_stack([np.ones(len(x)), x])

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (np.logaddexp(0, logits) - y * logits).sum() + (
            (weights - prior) ** 2
        ).sum() / 2

    weights = np.array(prior)
    for _ in range(50):
        predicted = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = design_matrix.T * (
            predicted * (1 - predicted)
        ) @ design_matrix + np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (predicted - y) + weights - prior
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), max(float(weights[1]), 0.0)
