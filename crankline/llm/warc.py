"""Read and write dictionary-compressed WARC archives.

Each task streams its own archives through Arrow file systems, using a directory accessible to all
executors. Each archive has a dictionary trained on its first records. Payloads are deduplicated by
digest and stored once; duplicate pages are written as revisit records.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from crankline.llm.columns import or_empty
from crankline.llm.tasks import with_small_arrow_batches
from crankline.llm.warc_format import (
    build_dictionary_frame,
    format_record,
    parse_fields,
    read_records,
    train_dictionary,
)
from crankline.operators.joins import skew_aware_join
from crankline.session import materialize_to_parquet
from crankline.sources import files

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_VISIBLE_ASCII = bytes(range(33, 127)).decode()
_BYTES_PER_BATCH = 2**21
_ARCHIVE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "records": pa.int64(),
        "raw_bytes": pa.int64(),
        "file_bytes": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "path": pa.string(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive settings. Files roll over at `archive_bytes`, and each trains a dictionary on its first `training_bytes`."""

    archive_bytes: int = 2**30
    training_bytes: int = 2**22
    level: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    layout: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return one row per archive.

    Among pages sharing a payload of at least `min_revisit_bytes`, the largest id gets the response record
    and the others get revisit records. `captured_at` is in UTC. Null html becomes an empty payload and a
    null url becomes `NO_URL`; spaces, control and non-ASCII characters in a url are percent-encoded.
    Payloads are never truncated. Duplicate rows each get a record, a row with a null id is always a
    response, and empty input produces no archives. Other columns are ignored, regardless of their names.

    An archive is moved to its final name only once complete, and a retried task writes the same names.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(
            f"Archives are written to a new folder, and {folder} exists."
        )
    write_partition = partial(
        _write_partition,
        files.qualify_path(spark, folder),
        f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        layout,
    )
    captures = with_small_arrow_batches(_with_originals(pages, min_revisit_bytes))
    return materialize_to_parquet(
        captures.mapInArrow(write_partition, from_arrow_schema(_ARCHIVE_SCHEMA))
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each archive in a folder."""
    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return archive_files.select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the archives at `path`, using one task per archive.

    A revisit has a null `payload`, the size and digest of the original payload, and the original's
    `page_id` in `refers_to`. Digests are base32-encoded SHA-1. A digest mismatch raises an error.
    """
    paths = archives.select("path").repartition(max(archives.count(), 1))
    return paths.mapInArrow(_read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """For pages with a duplicated payload, add the id and url of the page that stores it.

    Payloads are matched by SHA-256 because SHA-1 collisions can be crafted.
    """
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce("url", lit(NO_URL)).alias("url"),
        or_empty("html").cast("binary").alias("payload"),
    )
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    eligible = captures.where(length("payload") >= min_revisit_bytes)
    max_id_page = F.max(struct("page_id", "url")).alias("last")
    payload_groups = eligible.groupBy("content").agg(
        max_id_page, F.count("*").alias("pages")
    )
    originals = payload_groups.where(col("pages") > 1).select(
        "content",
        col("last.page_id").alias("original_id"),
        col("last.url").alias("original_url"),
    )
    return skew_aware_join(
        captures, materialize_to_parquet(originals), "content", "left"
    ).drop("content")


def _write_partition(
    folder: str, date: str, layout: ArchiveConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_record(date, **page) for batch in batches for page in batch.to_pylist()
    )
    for archive_index in count():
        training_records = _take_records(
            records, min(layout.training_bytes, layout.archive_bytes)
        )
        if not training_records:
            return
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{archive_index:04d}{SUFFIX}"
        )
        yield pa.RecordBatch.from_pylist(
            [_write_archive(folder, file_name, training_records, records, layout)],
            _ARCHIVE_SCHEMA,
        )


def _write_archive(
    folder: str,
    file_name: str,
    training_records: list[bytes],
    remaining_records: Iterator[bytes],
    layout: ArchiveConfig,
) -> dict:
    """Train a dictionary on `training_records`, write them all, then write `remaining_records` until the archive is full."""
    dictionary = train_dictionary(training_records, layout.level)
    compressor = zstandard.ZstdCompressor(
        level=layout.level, dict_data=dictionary, write_checksum=True
    )
    file_system, dir_path = _locate(folder)
    file_system.create_dir(dir_path)
    temp_path = f"{dir_path}/.{file_name}.{uuid.uuid4().hex}"
    record_count = 0
    raw_bytes = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        file_bytes = file.write(build_dictionary_frame(dictionary))
        for record in chain(training_records, remaining_records):
            file_bytes += file.write(compressor.compress(record))
            record_count, raw_bytes = record_count + 1, raw_bytes + len(record)
            if (
                record_count >= len(training_records)
                and file_bytes >= layout.archive_bytes
            ):
                break
    file_system.move(temp_path, f"{dir_path}/{file_name}")
    return {
        "path": f"{folder}/{file_name}",
        "records": record_count,
        "raw_bytes": raw_bytes,
        "file_bytes": file_bytes,
    }


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    digest = _payload_digest(payload)

    def build_record_id(target_page_id: int | None, target_url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_url} {target_page_id} {date} {digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _VISIBLE_ASCII),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if page_id is None or original_id in (None, page_id):
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_id, original_url),
        "WARC-Refers-To-Target-URI": quote(original_url, _VISIBLE_ASCII),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original_id,
    }
    return format_record(fields | revisit_fields, http_header)


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_system, file_path = _locate(path)
        rows, buffered_bytes = [], 0
        with file_system.open_input_file(file_path) as file:
            for offset, fields, block in read_records(file):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(
                        _record_to_row(fields, block) | {"path": path, "offset": offset}
                    )
                    buffered_bytes += len(block)
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = declared_digest if algorithm == "sha1" else None
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(parse_fields(http_header).get("content-length"))
    elif digest not in (None, actual_digest := _payload_digest(payload)):
        raise ValueError(
            f"The payload of record {fields.get('warc-record-id')} does not match its digest."
        )
    else:
        digest, size = actual_digest, len(payload)
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _take_records(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    batch = []
    for record in records:
        batch.append(record)
        byte_budget -= len(record)
        if byte_budget <= 0:
            break
    return batch


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path. Arrow uses the s3 scheme instead of s3a."""
    return FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), "/:@") if ":" in path else path
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
