"""Path-based entry points for the corpus operators, run via ``python -m barloom.llm``."""

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from barloom.llm import (
    chat,
    mixing,
    multiprobe,
    pieces,
    simhash,
    threshold_search,
    token_counts,
    token_records,
    toxicity,
    toxicity_training,
    warc_sink,
    warc_source,
)
from barloom.sources import storage
from barloom.sources.tables import write_table


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    storage.require_exists(spark, path)
    return spark.read.parquet(path)


def fit_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    model: str,
    max_examples: int = 200_000,
) -> DataFrame:
    """Train a toxicity model on labelled documents and save it."""
    config = toxicity_training.TrainingConfig(max_examples)
    trained_model = toxicity_training.fit_toxicity(
        _read_parquet(spark, documents), _read_parquet(spark, labels), config
    )
    return toxicity.save_model(spark, trained_model, model)


def drop_toxic(
    spark: SparkSession, documents: str, model: str, output: str, threshold: float = 0.5
) -> DataFrame:
    """Keep documents whose toxicity score from a saved model is below the threshold."""
    loaded_model = toxicity.load_model(spark, model)
    return write_table(
        toxicity.drop_toxic(_read_parquet(spark, documents), loaded_model, threshold),
        output,
    )


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping one per near-duplicate group."""
    config = simhash.SimHashConfig(shingle_words, max_distance)
    return write_table(
        simhash.drop_near_duplicates(_read_parquet(spark, documents), config), output
    )


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Resample documents to match JSON source weights such as '{"web": 3, "books": 1}'."""
    config = mixing.MixConfig(total_share, max_epochs)
    mixed_df = mixing.mix_documents(
        _read_parquet(spark, documents), json.loads(weights), config
    )
    return write_table(mixed_df, output)


def count_tokens(
    spark: SparkSession, documents: str, vocabulary: str, output: str
) -> DataFrame:
    """Count the tokens in each document using a SentencePiece vocabulary."""
    counts_col = token_counts.count_tokens("text", vocabulary).alias("counts")
    counts_df = _read_parquet(spark, documents).select("doc_id", counts_col)
    return write_table(counts_df.select("doc_id", "counts.*"), output)


def encode_pieces(
    spark: SparkSession, documents: str, vocabulary: str, output: str
) -> DataFrame:
    """Encode each document as token ids using a SentencePiece BPE model."""
    token_ids = pieces.encode_pieces("text", vocabulary).alias("ids")
    return write_table(
        _read_parquet(spark, documents).select("doc_id", token_ids), output
    )


def write_token_records(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int | None = None,
) -> DataFrame:
    """Write binary token records from the ids column, or from text if given a tokenizer file."""
    documents_df = _read_parquet(spark, documents)
    if tokenizer is None:
        return token_records.write_token_records(documents_df, output, end_id)
    return token_records.write_tokenized(documents_df, output, tokenizer, end_id)


def format_chats(spark: SparkSession, turns: str, output: str) -> DataFrame:
    """Format conversations as training text with the spans to train on."""
    return write_table(chat.format_conversations(_read_parquet(spark, turns)), output)


def archive_pages(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Write pages as WARC archives, using revisit records for duplicate payloads."""
    warc_sink.write_warc(_read_parquet(spark, pages), output, dt.datetime.now(dt.UTC))
    return warc_source.read_warc(spark, output, "page_id long, record_type string")


def extract_pages(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Extract the URI, date, status and payload of each response in a WARC directory."""
    schema = "record_type string, target_uri string, date string, http_status int, payload binary"
    responses_df = warc_source.read_warc(
        spark, archives, schema, "record_type = 'response'"
    )
    return write_table(responses_df.drop("record_type"), output)


def search_vectors(
    spark: SparkSession,
    queries: str,
    vectors: str,
    output: str,
    k: int = 20,
    exact: bool = False,
) -> DataFrame:
    """Find each query's top-k inner products using LSH or exact search on quantized vectors."""
    search_fn = (
        threshold_search.exact_top_k if exact else multiprobe.approximate_neighbours
    )
    return write_table(
        search_fn(_read_parquet(spark, queries), _read_parquet(spark, vectors), k),
        output,
    )


JOBS = (
    fit_toxicity,
    drop_toxic,
    drop_near_duplicates,
    mix_sources,
    count_tokens,
    encode_pieces,
    write_token_records,
    format_chats,
    archive_pages,
    extract_pages,
    search_vectors,
)
