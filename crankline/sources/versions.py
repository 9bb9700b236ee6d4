"""The table commit log: numbered manifests that list the directories in each version."""

import bisect
import json
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from crankline.sources import files

VERSIONS_DIR = "_versions"


class Batch(NamedTuple):
    """A per-writer batch ID for idempotent writes. A table skips batches it has already committed."""

    writer: str
    number: int


@dataclass(frozen=True)
class Part:
    """A single change: a directory of added rows and a directory of tombstones (keys deleted from earlier parts)."""

    adds: str | None
    removes: str | None
    size: int


@dataclass(frozen=True)
class Version:
    """A manifest of a table's parts, last batch per writer and file layout. Version 0 means no table exists.

    `only_merges` marks a compaction, which has the same rows as the previous version in fewer parts.
    """

    number: int = 0
    parts: list[Part] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    layout: dict = field(default_factory=dict)
    only_merges: bool = False

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number


def _version_file_path(table_path: str, number: int) -> str:
    return f"{table_path}/{VERSIONS_DIR}/{number:010d}.json"


def read(spark: SparkSession, table_path: str, number: int) -> Version:
    if number == 0:
        return Version()
    manifest = json.loads(
        files.read_text(spark, _version_file_path(table_path, number))
    )
    return Version(**manifest | {"parts": [Part(**part) for part in manifest["parts"]]})


def get_latest_version(spark: SparkSession, table_path: str) -> Version:
    """Return the latest version. Version numbers are contiguous, so exponential search avoids listing the log."""

    def is_missing(number: int) -> bool:
        return not files.exists(spark, _version_file_path(table_path, number))

    upper = 1
    while not is_missing(upper):
        upper *= 2
    lower = upper // 2
    return read(
        spark,
        table_path,
        lower + bisect.bisect(range(lower + 1, upper), False, key=is_missing),
    )


def find_batch_version(
    spark: SparkSession, table_path: str, batch: Batch, latest: Version
) -> int:
    """Return the version number that committed `batch`, or `latest.number + 1` if it is uncommitted."""
    return bisect.bisect(
        range(latest.number + 1),
        False,
        key=lambda n: read(spark, table_path, n).includes(batch),
    )


def publish(spark: SparkSession, table_path: str, version: Version) -> bool:
    """Write the manifest for `version`. Return False if another writer already committed that version number."""
    return files.publish_text(
        spark,
        _version_file_path(table_path, version.number),
        json.dumps(asdict(version)),
    )
