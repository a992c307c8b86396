"""Read and unpack directories of text files whose headers and layouts vary from file to file."""

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.sources import storage
from barloom.sources.task_files import get_executor_dir

MAX_WHOLE_FILE_BYTES = 8 << 20

# Characters that file systems reject, and prefixes that Spark hides or that allow path traversal.
_UNSAFE_PATH_PATTERN = re.compile(r"[^A-Za-z0-9_./-]|(?:^|(?<=/))[_./]|/\Z")


def unpack_files(archive_df: DataFrame, output_dir: str) -> int:
    """Write each row's ``body`` to its ``file_path``, and return the number of files written.

    Writes run on executors and are idempotent under task retries. Unsafe path characters are
    percent-encoded, so no file is written outside ``output_dir``; ``read_lines`` decodes them.
    """
    spark = archive_df.sparkSession
    executor_dir = get_executor_dir(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = executor_dir.connect()
        for batch in batches:
            for path, body in zip(
                batch["file_path"].to_pylist(), batch["body"], strict=True
            ):
                target_path = (
                    f"{root}/{_UNSAFE_PATH_PATTERN.sub(_percent_encode, path)}"
                )
                file_system.create_dir(posixpath.dirname(target_path))
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    storage.make_dirs(spark, output_dir)
    files_df = archive_df.select("file_path", "body").hint("rebalance")
    return (
        files_df.mapInArrow(write_partition, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def _percent_encode(match: re.Match) -> str:
    return "".join(f"%{byte:02X}" for byte in match[0].encode())


def read_lines(
    spark: SparkSession,
    input_dir: str,
    name_glob: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read the lines after the header of every file whose name matches the glob.

    Columns: ``file_path`` relative to ``input_dir``, the file's ``header``, ``line_no`` (1 for
    the line after the header), and ``line``. Lines end in LF or CRLF, and a leading byte-order
    mark is stripped from the header. Empty lines are dropped but still count toward ``line_no``.

    Files of up to ``whole_file_bytes`` are read whole, which avoids a shuffle. Larger files
    are split across tasks and produce the same rows.
    """
    storage.require_exists(spark, input_dir)
    file_path = _relative_path_expr(storage.qualify_path(spark, input_dir)).alias(
        "file_path"
    )
    is_small = F.col("_metadata.file_size") <= whole_file_bytes

    def read_text(**options) -> DataFrame:
        return spark.read.text(
            input_dir, recursiveFileLookup=True, pathGlobFilter=name_glob, **options
        )

    files_df = read_text(wholetext=True)
    lines_df = _number_whole_file_lines(
        files_df.filter(is_small).select(file_path, "value")
    )
    if not files_df.filter(~is_small).isEmpty():
        block_start = F.col("_metadata.file_block_start").alias("block")
        large_files_df = read_text(lineSep="\n").filter(~is_small)
        large_files_df = large_files_df.select(
            file_path, block_start, "_metadata.file_size", "value"
        )
        lines_df = lines_df.unionByName(_number_split_file_lines(large_files_df))
    return lines_df.filter((F.col("line_no") > 0) & (F.col("line") != ""))


def _relative_path_expr(root_uri: str) -> Column:
    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    root = unquote(urlparse(root_uri).path).rstrip("/")
    absolute_path = percent_decode(
        F.regexp_replace("_metadata.file_path", r"^[^:/]+:(//[^/]*)?", "")
    )
    return percent_decode(F.substr(absolute_path, F.lit(len(root) + 2)))


def _number_whole_file_lines(files_df: DataFrame) -> DataFrame:
    text = F.regexp_replace("value", f"^{storage.BYTE_ORDER_MARK}", "")
    lines_df = files_df.select("file_path", F.split(text, r"\r?\n").alias("lines"))
    # A nullable expression here makes Spark add a filter that evaluates the split a second time.
    with_header_df = lines_df.withColumn(
        "header", F.coalesce(F.get("lines", 0), F.lit(""))
    )
    numbered_lines = F.posexplode_outer("lines").alias("line_no", "line")
    return with_header_df.select("file_path", "header", numbered_lines)


def _number_split_file_lines(lines_df: DataFrame) -> DataFrame:
    """Number lines within each file block, then offset them by the earlier blocks' line counts."""
    lines_df = storage.checkpoint_table(
        lines_df.withColumn("id", F.monotonically_increasing_id())
    )
    blocks_df = lines_df.groupBy("file_path", "block", "file_size").agg(
        F.count("*").alias("size"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.min(F.struct("id", "value")).alias("first"),
    )

    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("block")
    # The line reader strips any BOM and does not report whether the last line ended in LF. One
    # extra byte, allowing for a BOM, means it did not, so a trailing CR there is part of the data.
    extra_bytes = F.sum("bytes").over(file_window) - F.col("file_size")
    is_unterminated = extra_bytes.isin(1, 1 - len(storage.BYTE_ORDER_MARK.encode()))
    blocks_df = blocks_df.select(
        "file_path",
        "block",
        F.first("first.value").over(ordered_window).alias("header"),
        (F.sum("size").over(ordered_window) - F.col("size") - F.col("first.id")).alias(
            "shift"
        ),
        F.when(is_unterminated, F.sum("size").over(file_window) - 1).alias("cut_line"),
    )

    def strip_cr(col_name: str) -> Column:
        return F.regexp_replace(col_name, r"\r\z", "")

    line_no = F.col("id") + F.col("shift")
    line = F.when(line_no == F.col("cut_line"), F.col("value")).otherwise(
        strip_cr("value")
    )
    return lines_df.join(blocks_df, ["file_path", "block"]).select(
        "file_path",
        strip_cr("header").alias("header"),
        line_no.alias("line_no"),
        line.alias("line"),
    )
