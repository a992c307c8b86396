"""Corpus table helpers and the configuration shared by the corpus queries and pipeline."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.mixing import MixConfig
from barloom.llm.pieces import round_trip_pieces
from barloom.llm.simhash import SimHashConfig
from barloom.llm.toxicity import ToxicityModel
from barloom.llm.toxicity_training import fit_toxicity
from barloom.llm.vocabulary import get_vocabulary_path
from barloom.sources import storage

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=2)
MIX_CONFIG = MixConfig(total_share=1.5, max_epochs=2)
WEIGHT_CYCLE = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    path = f"{data_dir}/{name}.parquet"
    storage.require_exists(spark, path)
    return spark.read.parquet(path)


def cycling_weights(sources: list[str | None]) -> list[int]:
    """Assign the repeating weights 5, 2, 1, 5, ... to the sources in order."""
    return list(islice(cycle(WEIGHT_CYCLE), len(sources)))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout set, whose labels are kept for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def encode_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents into SentencePiece ``ids``, with hashes of the ids and decoded text."""
    pieces = round_trip_pieces(
        "text", get_vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    ).alias("pieces")
    joined_ids = F.array_join(F.col("pieces.ids").cast("array<string>"), ",")
    return documents.select("doc_id", pieces).select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
        "pieces.ids",
    )
