"""Direct file system access from Python tasks, for formats that Spark does not support."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from barloom.sources import storage

_S3_SCHEMES = ("s3", "s3a", "s3n")

# Maps Hadoop S3A config keys to Arrow S3FileSystem arguments.
_S3_OPTION_MAP = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class ExecutorDir:
    """A directory URI and the connection options needed to access it without a JVM."""

    uri: str
    access: dict[str, str] = field(default_factory=dict, repr=False)

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the directory's path within it."""
        parsed_uri = urlparse(self.uri)
        if parsed_uri.scheme in _S3_SCHEMES:
            return fs.S3FileSystem(**self.access), parsed_uri.netloc + unquote(
                parsed_uri.path
            )
        return fs.FileSystem.from_uri(self.uri)


def get_executor_dir(spark: SparkSession, directory: str) -> ExecutorDir:
    """Build an ``ExecutorDir`` using the session's S3 config. Per-bucket keys take precedence."""
    parsed_uri = urlparse(directory)
    if parsed_uri.scheme not in _S3_SCHEMES:
        return ExecutorDir(storage.qualify_path(spark, directory))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    s3_options = {
        option: hadoop_conf.get(
            f"fs.s3a.bucket.{parsed_uri.netloc}.{key}", hadoop_conf.get(f"fs.s3a.{key}")
        )
        for key, option in _S3_OPTION_MAP.items()
    }
    return ExecutorDir(
        directory, {option: value for option, value in s3_options.items() if value}
    )


@contextmanager
def whole_file(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed task leaves only a hidden temporary file."""
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
