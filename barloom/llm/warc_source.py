"""A Spark data source for directories of WARC archives.

Small files are bin-packed into partitions by size, and a large file is split across tasks if it
has a sidecar index of record boundaries. Filters on the record type or any other header are
evaluated as soon as a record's headers are parsed. The payload is neither read nor decoded if the
record is filtered out or no requested column needs it.
"""

import io
import json
import math
import operator
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from barloom.errors import SchemaError
from barloom.llm import warc_format
from barloom.llm.warc_format import MalformedArchiveError, WarcRecord
from barloom.sources import storage
from barloom.sources.task_files import ExecutorDir, get_executor_dir

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, target_uri string, "
    "date string, content_type string, content_length long, payload_digest string, "
    "refers_to string, headers map<string, string>, http_status int, payload binary"
)

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096
_BLOCK_COLUMNS = {"http_status", "payload"}
_NON_HEADER_COLUMNS = {"file", "offset", "headers", *_BLOCK_COLUMNS}

_COMPARISON_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_NULL_AWARE_FILTERS = (
    datasource.IsNull,
    datasource.IsNotNull,
    datasource.EqualNullSafe,
)


class ArchiveSplit(NamedTuple):
    """The byte range of an archive that one task reads, before alignment to record boundaries."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


def read_warc(
    spark: SparkSession,
    path: str,
    schema: StructType | str = RECORD_SCHEMA,
    where: Column | str | None = None,
) -> DataFrame:
    """Read the records matching ``where`` from one archive or, recursively, from a directory.

    ``schema`` may contain any columns of ``RECORD_SCHEMA``; omit ``payload`` and ``http_status`` to
    read headers only. Any other string or long column maps to the header of that name, with or
    without the ``WARC-`` prefix: ``ip_address`` reads WARC-IP-Address. Missing or unparsable
    headers are null. The payload is the body for HTTP messages and the whole block otherwise. A
    directory without archives yields no rows, and a corrupt archive raises an error with its path.

    Enables filter pushdown for Python data sources on the session. Only ``where`` is pushed down.
    """
    storage.require_exists(spark, path)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcSource)
    location = get_executor_dir(spark, path)
    options = {
        "secrets": json.dumps(location.access),
        "minPartitions": spark.sparkContext.defaultParallelism,
        "partitionBytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
    }
    records = spark.read.load(location.uri, WarcSource.name(), schema, **options)
    filtered = records if where is None else records.where(where)
    # Spark keeps one reader per loaded Python source, so filters pushed down by one query would
    # leak into other queries on this DataFrame. A non-deterministic filter blocks further pushdown.
    return filtered.where(F.spark_partition_id() >= 0)


class WarcSource(datasource.DataSource):
    """The ``warc`` data source. Options: ``path``, ``partitionBytes`` and ``minPartitions``.

    Prefer ``read_warc``: a DataFrame loaded directly retains the pushed filters of its last query.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        location = ExecutorDir(
            self.options["path"], json.loads(self.options.get("secrets", "{}"))
        )
        partition_bytes = int(self.options.get("partitionBytes", 128 << 20))
        return WarcReader(
            location, schema, partition_bytes, int(self.options.get("minPartitions", 1))
        )


class WarcReader(datasource.DataSourceReader):
    """Plans and reads the input partitions of a WARC scan."""

    def __init__(
        self,
        location: ExecutorDir,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int = 1,
    ) -> None:
        self._place, self._schema = location, schema
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._header_types = {
            field.name: field.dataType
            for field in schema
            if field.name not in _NON_HEADER_COLUMNS
        }
        if not set(self._header_types.values()) <= {StringType(), LongType()}:
            raise SchemaError("A header can only be read as a string or a long")
        self._conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down filters on individual headers and return the rest for Spark to evaluate."""
        self._conditions = list(filter(self._is_on_header, filters))
        return [predicate for predicate in filters if not self._is_on_header(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack splits into partitions, largest first.

        The target size is the smaller of the partition size limit and the input bytes per core.
        """
        files, existing_paths = self._listing()
        bytes_per_core = sum(file.size for file in files) // self._min_partitions + 1
        max_bytes = min(self._partition_bytes, bytes_per_core)
        splits = []
        for file in files:
            should_split = (
                warc_format.get_split_index_path(file.path) in existing_paths
                and file.size > max_bytes
            )
            n_splits = math.ceil(file.size / max_bytes) if should_split else 1
            offsets = (file.size * i // n_splits for i in range(n_splits + 1))
            splits += [
                ArchiveSplit(file.path, *byte_range) for byte_range in pairwise(offsets)
            ]
        split_groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if split_groups[-1] and group_bytes + split.size > max_bytes:
                split_groups.append([])
                group_bytes = 0
            split_groups[-1].append(split)
            group_bytes += split.size
        return [datasource.InputPartition(group) for group in split_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records as Arrow batches of bounded size."""
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _listing(self) -> tuple[list[fs.FileInfo], set[str]]:
        """Return the archives to read and the set of listed file paths, including split indexes."""
        file_system, root = self._place.connect()
        if (root_info := file_system.get_file_info(root)).is_file:
            archives, entries = [root_info], [
                file_system.get_file_info(warc_format.get_split_index_path(root))
            ]
        else:
            entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                file
                for file in entries
                if file.is_file and file.path.endswith(_ARCHIVE_SUFFIXES)
                if not re.search(r"(^|/)[._]", file.path.removeprefix(root))
            ]
        return archives, {file.path for file in entries if file.is_file}

    def _rows(self, splits: list[ArchiveSplit]) -> Iterator[dict]:
        file_system, _ = self._place.connect()
        for path, start, end in splits:
            with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as file:
                if end - start < (file_size := file.seek(0, io.SEEK_END)):
                    with file_system.open_input_stream(
                        warc_format.get_split_index_path(path)
                    ) as index_file:
                        start, end = warc_format.align_to_record_boundaries(
                            index_file.read(), file_size, start, end
                        )
                try:
                    for record in warc_format.read_records(file, start, end):
                        if all(
                            self._holds(predicate, record.headers)
                            for predicate in self._conditions
                        ):
                            yield self._row(path, record)
                except (MalformedArchiveError, zlib.error) as error:
                    raise MalformedArchiveError(f"{path}: {error}") from error

    def _row(self, path: str, record: WarcRecord) -> dict:
        row = {name: self._header(name, record.headers) for name in self._header_types}
        row |= {"file": path, "offset": record.offset, "headers": record.headers}
        if not _BLOCK_COLUMNS.isdisjoint(self._schema.names):
            row["payload"] = record.read_block()
            if (
                record.headers.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                row["http_status"], row["payload"] = warc_format.parse_http_response(
                    row["payload"]
                )
        return row

    def _header(self, column: str, headers: dict[str, str]) -> str | int | None:
        header_name = (
            "type" if column == "record_type" else column.lower().replace("_", "-")
        )
        value = headers.get(f"warc-{header_name}", headers.get(header_name))
        if value is None or isinstance(self._header_types[column], StringType):
            return value
        is_long = (
            re.fullmatch(r"-?[0-9]{1,19}", value) and -(1 << 63) <= int(value) < 1 << 63
        )
        return int(value) if is_long else None

    def _is_on_header(self, predicate: datasource.Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._is_on_header(predicate.child)
        is_supported = isinstance(
            predicate, (*_COMPARISON_OPERATORS, *_NULL_AWARE_FILTERS)
        )
        return is_supported and ".".join(predicate.attribute) in self._header_types

    def _holds(
        self, predicate: datasource.Filter, headers: dict[str, str]
    ) -> bool | None:
        """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
        if isinstance(predicate, datasource.Not):
            child_result = self._holds(predicate.child, headers)
            return None if child_result is None else not child_result
        value = self._header(".".join(predicate.attribute), headers)
        if isinstance(predicate, datasource.EqualNullSafe):
            return value == predicate.value
        if isinstance(predicate, _NULL_AWARE_FILTERS):
            return (value is None) == isinstance(predicate, datasource.IsNull)
        return (
            None
            if value is None
            else _COMPARISON_OPERATORS[type(predicate)](value, predicate.value)
        )
