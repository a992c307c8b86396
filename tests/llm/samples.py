"""Synthetic texts and tables for the corpus tests. None of the text comes from real people."""

import random
import struct
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.sources.tables import create_local_table

SYLLABLES = ("ta", "ren", "mo", "ki", "sul", "é", "sch", "ña", "ing", "or")


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate text made of random words of one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "  leading and trailing   ",
    "ÄÖÜ İ ΣΟΦΟΣ ß \N{NO-BREAK SPACE}x \x1c\x85 e\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE}",
    "日本語のテキスト 🦜🦜 \U0010ffff \x00 \N{REPLACEMENT CHARACTER}",
    "\N{LOWER ONE EIGHTH BLOCK}mark \N{LOWER ONE EIGHTH BLOCK} <s> </s> <unk> <0x41> <|endoftext|>",
    "it's 1234.50, isn't it?\n\n" + " " * 37 + "aaaaaaa",
    "ab" * 1500,
]

LONG_TEXT = generate_text(400_000, seed=99)


def build_sentencepiece_model(
    scores: dict[str, float], use_bpe: bool, byte_fallback: bool
) -> bytes:
    """Serialize a SentencePiece model. Without byte fallback, it also collapses whitespace."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, piece_type: int, score: float = 0) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [encode_piece("<unk>", 2), encode_piece("<s>", 3), encode_piece("</s>", 3)]
    pieces += [encode_piece(text, 1, score) for text, score in scores.items()]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 6) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = encode_field(
        2, bytes([0x18, 1 + use_bpe, 0x98, 0x02, byte_fallback])
    )
    return (
        b"".join(pieces)
        + trainer_spec
        + encode_field(3, bytes([0x20, not byte_fallback]))
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_local_table(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def collect_by_doc_id(df: DataFrame, column) -> list:
    """Collect the values of a column expression, ordered by ``doc_id``."""
    table = df.select("doc_id", column.alias("value")).toArrow()
    return table.sort_by("doc_id")["value"].to_pylist()


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table in a data directory, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def run_sql(data_dir: str, table_name: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against a single table in a data directory."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(statement).to_arrow_table()
