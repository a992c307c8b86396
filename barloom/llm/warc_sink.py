"""Write web pages to WARC archives, deduplicating payloads with revisit records."""

import base64
import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.errors import OutputPathConflictError
from barloom.llm import arrays, warc_format
from barloom.llm.skew import salted_min_or_max, with_salt
from barloom.sources import storage
from barloom.sources.tables import materialize
from barloom.sources.task_files import ExecutorDir, get_executor_dir, whole_file

# The WARC 1.1 profile URI for a revisit whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing WARC archives.

    Payloads smaller than ``min_revisit_bytes`` are never deduplicated. A ``gzip_level`` of 0
    disables compression. A record boundary is indexed about every ``split_bytes``, so that
    several tasks can read one file.
    """

    min_revisit_bytes: int = 0
    gzip_level: int = 3
    file_bytes: int = 1 << 30
    split_bytes: int = 1 << 20


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 of a payload, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_warc(
    pages: DataFrame,
    output_dir: str,
    archived_at: dt.datetime,
    config: ArchiveConfig = ArchiveConfig(),
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Among pages with identical payloads, the one with the largest id becomes a response record and
    the others become revisit records that refer to it and have no payload. The Page-ID,
    Refers-To-Page-ID and Payload-Length headers carry the ids and the full payload length.
    ``output_dir`` must be empty; a ``_SUCCESS`` marker is written on completion.

    A null html is treated as empty and a null url as ``about:blank``. A null id sorts lowest and
    its header is omitted. Ties on id are broken by url, and duplicate rows produce duplicate
    records. Other columns are ignored, and an empty table produces no archive.
    """
    spark = pages.sparkSession
    if storage.list_dir(spark, output_dir):
        raise OutputPathConflictError(
            f"Will not write archives to {output_dir}: it is not empty"
        )
    storage.make_dirs(spark, output_dir)
    date = archived_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_partition, get_executor_dir(spark, output_dir), date, config
    )
    record_counts = _mark_revisits(pages, config).mapInArrow(
        write_partition, "records long"
    )
    n_records = record_counts.agg(F.sum("records")).first()[0] or 0
    storage.write_marker(spark, output_dir, "_SUCCESS")
    return n_records


def _mark_revisits(pages: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return ``page``, ``payload`` and, for revisits, the ``original`` page they refer to.

    Only duplicated payloads are joined, so the pages are not shuffled when there are few of them.
    """
    url = F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), url).alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    keyed = with_salt(keyed, "page")
    dedup_candidates = keyed.filter(F.length("payload") >= config.min_revisit_bytes)
    salted_groups = salted_min_or_max(
        dedup_candidates, "digest", "page", F.max, F.min("page").alias("lowest")
    )
    duplicates = salted_groups.filter(F.col("lowest") != F.col("of_key")).select(
        "digest", "salt", "of_key"
    )
    joined = keyed.join(materialize(duplicates), ["digest", "salt"], "left")
    return joined.select(
        "page", "payload", F.nullif("of_key", "page").alias("original")
    )


def _write_partition(
    place: ExecutorDir,
    date: str,
    config: ArchiveConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write WARC files named by partition id, so a retried task overwrites its own output."""
    records = (
        _serialize_page(date, **row)
        for batch in batches
        for row_slice in arrays.iter_slices(arrays.unpack_bytes(batch["payload"])[0])
        for row in batch[row_slice].to_pylist()
    )
    suffix = ".warc"
    if config.gzip_level:
        records = map(
            partial(warc_format.gzip_member, level=config.gzip_level), records
        )
        suffix = ".warc.gz"
    file_system, root = place.connect()
    partition_id = TaskContext.get().partitionId()
    with ExitStack() as pending_commits:
        for file_number, first_record in enumerate(records):
            path = f"{root}/part-{partition_id:07}-{file_number:05}{suffix}"
            archive, index_file = (
                pending_commits.enter_context(whole_file(file_system, file_path))
                for file_path in (path, warc_format.get_split_index_path(path))
            )
            with archive, index_file:
                count, split_offsets = _write_until_full(
                    archive, chain([first_record], records), config
                )
                index_file.write(warc_format.serialize_split_index(split_offsets))
            yield pa.record_batch({"records": [count]})


def _write_until_full(
    archive: pa.NativeFile, records: Iterator[bytes], config: ArchiveConfig
) -> tuple[int, list[int]]:
    """Write records until the file reaches ``file_bytes``; return the count and split offsets."""
    count, size, split_offsets = 0, 0, [0]
    for record in records:
        if size - split_offsets[-1] >= config.split_bytes:
            split_offsets.append(size)
        count = count + 1
        size = size + archive.write(record)
        if size >= config.file_bytes:
            break
    return count, [*split_offsets, size]


def _serialize_page(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = payload_digest(payload)

    def make_record_id(page_key: dict) -> str:
        name = f"{page_key['url']} {page_key['page_id']} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return warc_format.serialize_record(
        headers, http_headers.encode() + (b"" if original else payload)
    )
