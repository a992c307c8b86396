"""Path and marker file utilities built on the session's Hadoop file system."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from barloom.errors import MissingInputError, OutputPathConflictError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` unless the path exists."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI that resolves the same on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_first_line(spark: SparkSession, uri: str) -> str:
    """Return the first non-blank line of a possibly compressed text file, or an empty string."""
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_path = hadoop.fs.Path(java.net.URI(uri))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    if codec := hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(
        hadoop_path
    ):
        stream = codec.createInputStream(stream)
    with closing(
        java.io.BufferedReader(java.io.InputStreamReader(stream, "UTF-8"))
    ) as reader:
        lines = (
            line.removeprefix(BYTE_ORDER_MARK) for line in iter(reader.readLine, None)
        )
        return next(filter(str.strip, lines), "")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``OutputPathConflictError`` if the path contains anything other than Spark output.

    This prevents a mistyped output path from deleting unrelated files.
    """
    for name in list_dir(spark, path):
        if not name.startswith(("part-", "_", ".")) and "=" not in name:
            raise OutputPathConflictError(
                f"Will not replace {path}: {name} is not part of a table"
            )


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def write_marker(
    spark: SparkSession, directory: str, name: str, text: str = ""
) -> None:
    """Write a small marker file atomically."""
    file_system, target_path = _get_fs_and_path(spark, f"{directory}/{name}")
    _, temp_path = _get_fs_and_path(spark, f"{directory}/.draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"Could not publish {directory}/{name}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and intermediate tables.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only a local session falls back to
    a temporary directory, which is deleted when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barloom-")
        _delete_on_exit(spark, checkpoint_dir)
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and the row order within each."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    scratch_dir = new_temp_path(spark, "scratch")
    make_dirs(spark, scratch_dir)
    _delete_on_exit(spark, scratch_dir)
    return scratch_dir


def _delete_on_exit(spark: SparkSession, temp_dir: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
