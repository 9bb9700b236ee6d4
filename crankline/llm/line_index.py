"""An LSM-style index of each line's document frequency, stored as levels of sorted runs of line hashes.

A run is a Parquet table, bucketed and sorted by hash. Each batch is aggregated, sort-merge anti-joined with
the existing runs to drop entries that cannot affect the result, and written as a level 0 run. Once a level has
`fan_in` runs, they are compacted into one run at the next level. The joins never shuffle a run. Both the number
of runs and the number of merges per entry grow logarithmically with the number of batches.
"""

import json
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from crankline.operators.barrier import with_optimizer_barrier
from crankline.sources import files

_ENTRY_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"


class Run(NamedTuple):
    name: str
    level: int


class LineIndex:
    """A single-writer line index stored in the shared directory `path`.

    A line is common once it appears in `min_docs` documents. The first batch fixes `min_docs` and `buckets`,
    which defaults to the session's shuffle partition count. A batch is committed by publishing a small state
    file, so a job that fails mid-batch leaves the index unchanged. Files are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int,
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("It takes at least two runs to merge.")
        self._spark = spark
        self._path = files.qualify_path(spark, path)
        self._fan_in = fan_in
        state_paths = files.glob_paths(spark, f"{self._path}/state/*.json")
        state = (
            json.loads(files.read_text(spark, state_paths[-1])) if state_paths else {}
        )
        if state.get("min_docs", min_docs) != min_docs:
            raise ValueError(
                f"The index at {path} counts only as far as {state['min_docs']} documents."
            )
        self._min_docs = min_docs
        self._buckets = (
            state.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.batches: list[str] = state.get("batches", [])
        self.runs = [Run(*run) for run in state.get("runs", [])]

    def add(self, batch_id: str, line_hashes: DataFrame) -> None:
        """Add a batch of `doc_id` and `line_hash` rows, unless already committed. Batches must not share documents."""
        if batch_id in self.batches:
            return
        new_entries = line_hashes.groupBy("line_hash").agg(
            count_distinct("doc_id").alias("n_docs"),
            F.max("doc_id").cast("long").alias("keeper"),
        )
        new_entries = new_entries.repartition(self._buckets, "line_hash")
        for run in self.runs:
            common_entries = (
                self._only_common(self.read(run))
                .toDF("known_hash", "known_keeper")
                .hint("merge")
            )
            is_redundant = (col("line_hash") == col("known_hash")) & (
                col("keeper") <= col("known_keeper")
            )
            new_entries = new_entries.join(common_entries, is_redundant, "left_anti")
        self._publish(
            [*self.batches, batch_id],
            self._compacted([*self.runs, self._write(new_entries, level=0)]),
        )

    def common_lines(self) -> DataFrame:
        """Return each common line's `line_hash` and `keeper`, the largest id of a document containing it."""
        return self._only_common(
            self._merged(self.runs)
            if self.runs
            else self._spark.createDataFrame([], _ENTRY_SCHEMA)
        )

    def read(self, run: Run) -> DataFrame:
        """Read a run, registering it temporarily because Spark gets bucketing metadata only from the catalog."""
        self._spark.sql(
            f"CREATE TABLE {run.name} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self._buckets} BUCKETS LOCATION :folder",
            {"folder": f"{self._path}/{run.name}"},
        )
        entries = self._spark.table(run.name)
        self._forget(run)
        return entries

    def _write(self, entries: DataFrame, level: int) -> Run:
        run = Run(f"line_run_{uuid.uuid4().hex}", level)
        writer = (
            entries.write.format("parquet")
            .bucketBy(self._buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(run.name, path=f"{self._path}/{run.name}")
        self._forget(run)
        return run

    def _forget(self, run: Run) -> None:
        """Drop the run from the catalog. The table is external, so its files are not deleted."""
        self._spark.sql(f"DROP TABLE {run.name}")

    def _compacted(self, runs: list[Run]) -> list[Run]:
        """Compact full levels. Runs are ordered by non-increasing level, so only the tail needs checking."""
        while len(runs) >= self._fan_in and runs[-self._fan_in].level == runs[-1].level:
            merged_run = self._write(
                self._merged(runs[-self._fan_in :]), runs[-1].level + 1
            )
            runs = [*runs[: -self._fan_in], merged_run]
        return runs

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Spark 4.1 plans a union of plain bucketed scans as bucketed but concatenates them at execution, so
        # a groupBy would aggregate each run separately. The barrier's generator hides the bucketing.
        entries = reduce(
            DataFrame.union, [with_optimizer_barrier(self.read(run)) for run in runs]
        )
        by_line = entries.repartition(self._buckets, "line_hash").groupBy("line_hash")
        return by_line.agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _only_common(self, entries: DataFrame) -> DataFrame:
        return entries.filter(col("n_docs") >= self._min_docs).select(
            "line_hash", "keeper"
        )

    def _publish(self, batch_ids: list[str], runs: list[Run]) -> None:
        state = {
            "min_docs": self._min_docs,
            "buckets": self._buckets,
            "batches": batch_ids,
            "runs": runs,
        }
        if not files.publish_text(
            self._spark,
            f"{self._path}/state/{len(batch_ids):010d}.json",
            json.dumps(state),
        ):
            raise RuntimeError(
                f"Another job has extended the index at {self._path}; open it again."
            )
        self.batches, self.runs = batch_ids, runs
