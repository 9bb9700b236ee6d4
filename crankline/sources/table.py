"""A versioned, file-based table with atomic commits.

Spark's plain file sink exposes partial data after an interrupted append and clears the directory before an
overwrite. A `Table` instead writes each change to a new directory, then commits a small numbered manifest
listing the active directories. Files are never modified or deleted, so readers get a consistent snapshot.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from crankline import schemas
from crankline.operators.barrier import with_optimizer_barrier
from crankline.operators.joins import semi_join, key_range_filter, anti_join
from crankline.sources import files, versions
from crankline.sources.versions import Batch, Part, Version

# Partition column for date-partitioned tables.
DAY_COLUMN = "day"
MAX_COMMIT_ATTEMPTS = 3

_VERSION_DIR_PREFIX = "table_version="
_FORMAT_OPTIONS = {"json": schemas.JSON_OPTIONS}


@dataclass(frozen=True)
class Table:
    """A versioned table at `path`, created on first write. Deletes and upserts match on the `key` columns.

    Data is partitioned by the `partition_by` columns, or by the date of the `dated_by` timestamp column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    dated_by: str | None = None

    def exists(self) -> bool:
        return self._latest().number > 0

    def version(self) -> int:
        return self._latest().number

    def has_taken(self, batch: Batch) -> bool:
        return self._latest().includes(batch)

    def last_batch_of(self, writer: str) -> int | None:
        return self._latest().batches.get(writer)

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered on its key columns. A missing table reads as empty.

        Later writes do not affect the result. Unlike a downstream filter, `key_filter` also prunes tombstones.
        """
        return self._rows(self._latest().parts, key_filter)

    def read_with_day(self) -> DataFrame:
        """Read a date-partitioned table with its `DAY_COLUMN`, so that filters on it can prune partitions."""
        return self._rows(self._latest().parts, None, DAY_COLUMN)

    def written_since(self, start: int | Batch) -> DataFrame:
        """Return current rows written at or after a version or batch, including older rows rewritten by compaction."""
        latest = self._latest()
        start_version = (
            versions.find_batch_version(self.spark, self.path, start, latest)
            if isinstance(start, Batch)
            else start
        )
        return self._rows(
            [part for part in latest.parts if _get_part_version(part) >= start_version]
        )

    def changes(self, start_version: int, end_version: int) -> DataFrame:
        """Return the change feed for an inclusive version range, with `sign` 1 for inserts and -1 for deletes."""

        def classify_commit(transition: tuple[Version, Version]) -> str:
            old, new = transition
            return (
                "merge"
                if new.only_merges
                else "extend" if new.parts[: len(old.parts)] == old.parts else "replace"
            )

        history = (
            versions.read(self.spark, self.path, number)
            for number in range(start_version - 1, end_version + 1)
        )
        deltas = [empty(self.spark, schemas.record(self.schema, sign=schemas.INT))]
        for commit_type, transitions in groupby(pairwise(history), classify_commit):
            old, new = reduce(
                lambda acc, transition: (acc[0], transition[1]), transitions
            )
            if commit_type != "merge":
                new_parts = (
                    new.parts[len(old.parts) :]
                    if commit_type == "extend"
                    else new.parts
                )
                removed = (
                    self._removed_from(old.parts, new_parts)
                    if commit_type == "extend"
                    else self._rows(old.parts)
                )
                deltas += [
                    self._rows(new_parts).withColumn("sign", lit(1)),
                    removed.withColumn("sign", lit(-1)),
                ]
        return reduce(DataFrame.union, deltas)

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return [self._locate(part.adds) for part in self._latest().parts if part.adds]

    def superseded_folders(self) -> list[str]:
        """Return directories the current version no longer references, for a retention policy to expire."""
        latest = self._latest()
        active_folders = {
            self._locate(f)
            for part in latest.parts
            for f in (part.removes, part.adds)
            if f
        }
        in_progress_marker = f"/{_VERSION_DIR_PREFIX}{latest.number + 1}/"
        all_folders = files.glob_paths(self.spark, f"{self._data_root()}/*/*")
        return [
            folder
            for folder in all_folders
            if folder not in active_folders and in_progress_marker not in folder
        ]

    def create(self, source_path: str | None = None) -> "Table":
        """Create the table if it does not exist, optionally referencing the files at `source_path` in place."""
        if not self.exists():
            initial_parts = (
                [self._part(files.qualify_path(self.spark, source_path), None)]
                if source_path
                else []
            )
            self._commit(lambda latest: latest.parts or initial_parts)
        return self

    def append(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append `rows` and return them as written."""
        return self._rows(
            self._commit(
                lambda latest: [*latest.parts, self._write_part(latest, rows)], batch
            )[-1:]
        )

    def delete(self, keys: DataFrame, batch: Batch | None = None) -> None:
        self.change(remove=keys, batch=batch)

    def change(
        self,
        *,
        remove: DataFrame | None = None,
        add: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Delete rows matching the keys in `remove` and append `add`. Cost depends only on the size of the change."""
        self._commit(
            lambda latest: [*latest.parts, self._write_part(latest, add, remove)], batch
        )

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Insert `rows`, replacing any existing rows with the same key."""

        def build_parts(latest: Version) -> list[Part]:
            new_part = self._write_part(latest, rows)
            # Tombstones are read from unpartitioned directories, so partitioned data needs its keys written separately.
            tombstone_folder = (
                self._write_part(latest, None, self._rows([new_part])).removes
                if self._partitioning()
                else None
            )
            return [
                *latest.parts,
                Part(new_part.adds, tombstone_folder or new_part.adds, new_part.size),
            ]

        self._commit(build_parts, batch)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        self._commit(lambda latest: [self._write_part(latest, rows)], batch)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], batch: Batch | None = None
    ) -> None:
        """Overwrite the table with `transform` applied to its current rows, without losing concurrent writes."""
        self._commit(
            lambda latest: [
                self._write_part(latest, transform(self._rows(latest.parts)))
            ],
            batch,
        )

    def extend(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `transform` to the current snapshot, append the result to that snapshot, and return it as written."""

        def build_parts(latest: Version) -> list[Part]:
            return [
                *latest.parts,
                self._write_part(latest, transform(self._rows(latest.parts))),
            ]

        return self._rows(self._commit(build_parts)[-1:])

    def insert_absent(self, rows: DataFrame, *join_keys: str) -> DataFrame:
        """Append the rows with no existing match on `join_keys` and return them as written."""
        return self.extend(lambda existing: anti_join(rows, existing, *join_keys))

    def compact(self) -> None:
        """Compact the table into a single part, dropping deleted rows."""
        self._commit(lambda latest: self._merged_from(latest, 0), only_merges=True)

    def merge_recent(self) -> None:
        """Compact recent parts into one, starting at the first part no larger than all later parts combined.

        A row's part doubles in size each time it is compacted, so this can run frequently alongside a stream.
        """
        if _find_compaction_start(self._latest().parts) is not None:
            self._commit(
                lambda latest: self._merged_from(
                    latest, _find_compaction_start(latest.parts) or 0
                ),
                only_merges=True,
            )

    def _commit(
        self,
        build_parts: Callable[[Version], list[Part]],
        batch: Batch | None = None,
        only_merges: bool = False,
    ) -> list[Part]:
        """Commit `build_parts(latest)` with optimistic concurrency, retrying if another writer commits first."""
        for _ in range(MAX_COMMIT_ATTEMPTS):
            latest = self._latest()
            if latest.includes(batch):
                return []
            if latest.number == 0:
                self._refuse_foreign_files()
            batches = latest.batches | ({batch.writer: batch.number} if batch else {})
            next_version = Version(
                latest.number + 1,
                build_parts(latest),
                batches,
                self._layout(),
                only_merges,
            )
            if versions.publish(self.spark, self.path, next_version):
                return next_version.parts
        raise RuntimeError(
            f"Other writers kept changing {self.path}; nothing was committed."
        )

    def _refuse_foreign_files(self) -> None:
        """Raise if the path contains non-table files, since creating a table there would hide their rows."""
        entries = files.glob_paths(self.spark, f"{self.path}/*")
        if any(
            entry.rpartition("/")[2] not in ("data", versions.VERSIONS_DIR)
            for entry in entries
        ):
            raise FileExistsError(
                f"{self.path} holds other files. Create the table elsewhere, starting from them."
            )

    def _layout(self) -> dict:
        layout = {
            name: getattr(self, name)
            for name in ("key", "partition_by", "format", "dated_by")
        }
        return layout | {"schema": self.schema.jsonValue()}

    def _partitioning(self) -> tuple[str, ...]:
        return (DAY_COLUMN,) if self.dated_by else self.partition_by

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return with_day(rows, self.dated_by) if self.dated_by else rows

    def _latest(self) -> Version:
        return versions.get_latest_version(self.spark, self.path)

    def _merged_from(self, latest: Version, start_index: int) -> list[Part]:
        retained_parts = latest.parts[:start_index]
        parts_to_compact = latest.parts[start_index:]
        tombstones = self._removals(parts_to_compact) if retained_parts else None
        return [
            *retained_parts,
            self._write_part(latest, self._rows(parts_to_compact), tombstones),
        ]

    def _write_part(
        self, latest: Version, add: DataFrame | None, remove: DataFrame | None = None
    ) -> Part:
        def write(rows: DataFrame, partition_by: Sequence[str]) -> str:
            folder = (
                f"{_VERSION_DIR_PREFIX}{latest.number + 1}/write=w{uuid.uuid4().hex}"
            )
            if partition_by:
                # Rebalance to avoid small files while still splitting partitions too large for one task.
                rows = rows.hint("rebalance", *partition_by)
            writer = rows.write.format(self.format).options(
                **_FORMAT_OPTIONS.get(self.format, {})
            )
            writer.partitionBy(*partition_by).save(self._locate(folder))
            return folder

        return self._part(
            (
                None
                if add is None
                else write(self._with_day(add.to(self.schema)), self._partitioning())
            ),
            None if remove is None else write(remove.select(*self.key).distinct(), ()),
        )

    def _part(self, adds: str | None, removes: str | None) -> Part:
        size = sum(
            files.size_in_bytes(self.spark, self._locate(f))
            for f in (removes, adds)
            if f
        )
        return Part(adds, removes, size)

    def _rows(
        self, parts: list[Part], key_filter: Column | None = None, *extra_columns: str
    ) -> DataFrame:
        data_folders = [part.adds for part in parts if part.adds]
        storage_schema = (
            schemas.record(self.schema, **{DAY_COLUMN: schemas.DATE})
            if self.dated_by
            else self.schema
        )
        rows = self._load(
            [
                folder
                for folder in data_folders
                if folder.startswith(_VERSION_DIR_PREFIX)
            ],
            storage_schema,
        )
        for external_path in (
            folder
            for folder in data_folders
            if not folder.startswith(_VERSION_DIR_PREFIX)
        ):
            external_rows = self._with_day(
                self._reader()
                .schema(self.schema)
                .load(external_path)
                .select(*self.schema.names)
            )
            rows = rows.unionByName(
                external_rows.withColumn("table_version", lit(0)),
                allowMissingColumns=True,
            )
        rows = rows if key_filter is None else rows.filter(key_filter)
        tombstones = self._removals(parts[1:], key_filter)
        if tombstones is not None:
            key_conditions = [rows[name] == tombstones[name] for name in self.key]
            rows = rows.join(
                tombstones,
                [*key_conditions, rows.table_version < tombstones.removed_in],
                "left_anti",
            )
        return rows.select(*self.schema.names, *extra_columns)

    def _removals(
        self, parts: list[Part], key_filter: Column | None = None
    ) -> DataFrame | None:
        """Return the tombstones in `parts`: each deleted key with the latest version that deleted it."""
        folders = [part.removes for part in parts if part.removes]
        if not folders:
            return None
        if not self.key:
            raise ValueError(
                f"Rows were removed from {self.path}; open it with its key."
            )
        tombstones = self._load(
            folders, StructType([self.schema[name] for name in self.key])
        )
        tombstones = tombstones if key_filter is None else tombstones.filter(key_filter)
        return with_optimizer_barrier(
            tombstones.groupBy(*self.key).agg(
                F.max("table_version").alias("removed_in")
            )
        )

    def _removed_from(self, parts: list[Part], later_parts: list[Part]) -> DataFrame:
        tombstones = self._removals(later_parts)
        if tombstones is None:
            return empty(self.spark, self.schema)
        return semi_join(
            self._rows(parts, key_range_filter(tombstones, self.key[0])),
            tombstones,
            *self.key,
        )

    def _load(self, managed_folders: list[str], schema: StructType) -> DataFrame:
        """Load rows from table-managed directories, along with the version that wrote them."""
        root = self._data_root()
        read_schema = schemas.record(schema, table_version=schemas.INT)
        if not managed_folders:
            return empty(self.spark, read_schema)
        return (
            self._reader()
            .schema(read_schema)
            .option("basePath", root)
            .load([f"{root}/{f}" for f in managed_folders])
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.format).options(
            **_FORMAT_OPTIONS.get(self.format, {})
        )

    def _locate(self, folder: str) -> str:
        return (
            f"{self._data_root()}/{folder}"
            if folder.startswith(_VERSION_DIR_PREFIX)
            else folder
        )

    def _data_root(self) -> str:
        return files.qualify_path(self.spark, f"{self.path}/data")


def _find_compaction_start(parts: list[Part]) -> int | None:
    remaining_size = sum(part.size for part in parts)
    for index, part in enumerate(parts[:-1]):
        remaining_size -= part.size
        if part.size <= remaining_size:
            return index
    return None


def _get_part_version(part: Part) -> int:
    """Return the version that wrote `part`. External files registered at creation belong to version 1."""
    folder = part.adds or part.removes
    return (
        int(folder.removeprefix(_VERSION_DIR_PREFIX).partition("/")[0])
        if folder.startswith(_VERSION_DIR_PREFIX)
        else 1
    )


def with_day(rows: DataFrame, timestamp_column: str) -> DataFrame:
    """Add `DAY_COLUMN` as the date of `timestamp_column`, unless it is already present."""
    return (
        rows
        if DAY_COLUMN in rows.columns
        else rows.withColumn(DAY_COLUMN, col(timestamp_column).cast("date"))
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets Catalyst optimize away joins and unions with it."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at `path` using the schema and layout of its latest version."""
    metadata = versions.get_latest_version(spark, path).layout
    if not metadata:
        raise FileNotFoundError(f"There is no table at {path}.")
    layout = metadata | {
        "key": tuple(metadata["key"]),
        "partition_by": tuple(metadata["partition_by"]),
    }
    return Table(
        spark, path, **layout | {"schema": StructType.fromJson(metadata["schema"])}
    )


def publish(
    rows: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    format: str = "parquet",
) -> Table:
    """Create or overwrite the table at `path` with `rows`."""
    table = Table(
        rows.sparkSession, path, rows.schema, partition_by=partition_by, format=format
    )
    table.replace(rows)
    return table
