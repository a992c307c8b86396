"""Predefined queries that run the corpus operators on the full tables in a data directory."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import arrays, corpus
from barloom.llm.mixing import mix_sources, word_count
from barloom.llm.multiprobe import approximate_neighbours
from barloom.llm.simhash import find_near_duplicate_groups
from barloom.llm.threshold_search import exact_top_k
from barloom.llm.token_counts import count_tokens
from barloom.llm.token_records import read_token_records, write_tokenized
from barloom.llm.toxicity import score_toxicity
from barloom.llm.vocabulary import get_vocabulary_path
from barloom.llm.warc_sink import payload_digest, write_warc
from barloom.llm.warc_source import read_warc
from barloom.sources.storage import create_scratch_dir


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    documents_df = corpus.read_corpus_table(spark, data_dir, "documents")
    groups_df = find_near_duplicate_groups(documents_df, corpus.SIMHASH_CONFIG)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors_df = corpus.read_corpus_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k=20
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pre-tokens and the tokens in their most likely segmentation."""
    counts_col = count_tokens(
        "text", get_vocabulary_path(corpus.SENTENCEPIECE_MODEL_FILE)
    ).alias("counts")
    documents_df = corpus.read_corpus_table(spark, data_dir, "documents")
    return documents_df.select("doc_id", counts_col).select("doc_id", "counts.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and summarize each record.

    For responses, the length and digest are computed from the payload that was read back.
    Revisit records have no payload, so their header values are used instead.
    """
    scratch_dir = create_scratch_dir(spark)
    write_warc(
        corpus.read_corpus_table(spark, data_dir, "pages"),
        scratch_dir,
        dt.datetime.now(dt.UTC),
    )
    schema = (
        "page_id long, record_type string, refers_to_page_id long, payload_length long, "
        "payload_digest string, payload binary"
    )
    records_df = read_warc(
        spark, scratch_dir, schema, F.col("record_type").isin("response", "revisit")
    )

    @F.arrow_udf("string")
    def compute_digests(payloads: pa.Array) -> pa.Array:
        return pa.array(map(payload_digest, arrays.to_list(payloads)), pa.string())

    def select_by_record_type(computed_value, header_value):
        return F.when(F.col("record_type") == "response", computed_value).otherwise(
            header_value
        )

    header_digest = F.substring_index("payload_digest", ":", -1)
    return records_df.select(
        "page_id",
        select_by_record_type(F.length("payload"), F.col("payload_length")).alias(
            "payload_bytes"
        ),
        select_by_record_type(compute_digests("payload"), header_digest).alias(
            "payload_digest"
        ),
        "record_type",
        F.col("refers_to_page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
), hashed AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, 5 * i + 1, 5))::INT + 1, 1
       )), '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM hashed
"""


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece count and digests of its token ids and decoded text."""
    return corpus.encode_documents(
        corpus.read_corpus_table(spark, data_dir, "documents")
    ).drop("ids")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and summarize each record."""
    scratch_dir = create_scratch_dir(spark)
    documents_df = corpus.read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = get_vocabulary_path(corpus.WORD_TOKENIZER_FILE)
    write_tokenized(
        documents_df, scratch_dir, tokenizer_path, corpus.END_OF_DOCUMENT_ID
    )
    return read_token_records(spark, scratch_dir, packed=True).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    prediction = score_toxicity(
        "text", corpus.train_toxicity_model(spark, data_dir)
    ).alias("verdict")
    scored_df = corpus.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", prediction
    )
    return scored_df.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        "verdict.passages",
    )


def top_integer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours by quantized inner product for every 50th embedding."""
    vectors_df = corpus.read_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5, scale=256
    )


TOP_INTEGER_PRODUCTS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS step
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, sum(asking.step * other.step)::BIGINT AS score
    FROM components AS asking JOIN components AS other USING (dimension)
    WHERE asking.vec_id % 50 = 0 AND asking.vec_id <> other.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted 1.5-epoch mix."""
    documents_df = corpus.read_corpus_table(spark, data_dir, "documents")
    sizes_df = documents_df.select("doc_id", "source", word_count("text").alias("size"))
    mix_plan = mix_sources(sizes_df, corpus.cycling_weights, corpus.MIX_CONFIG)
    return mix_plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
