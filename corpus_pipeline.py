"""A four-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
``run`` materializes every stage as Parquet under ``spark.checkpoint.dir``, so losing an
executor only requires rerunning its own tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.llm import corpus
from barloom.llm.mixing import mix_documents
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.toxicity import drop_toxic
from barloom.sources.tables import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keep null and empty texts."""
    return drop_toxic(docs, corpus.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, with the smallest ID. Rows with a null ID are kept."""
    return drop_near_duplicates(docs, corpus.SIMHASH_CONFIG)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the mix weights, so each appears zero, one or two times."""
    return mix_documents(docs, corpus.cycling_weights, corpus.MIX_CONFIG)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and decoded text. Treat null as empty."""
    return corpus.encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, and return the final stage's output."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
