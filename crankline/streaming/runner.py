"""Start streaming queries whose micro-batches are committed to tables exactly once."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crankline.session import with_defaults
from crankline.sources.datasets import MESSAGES, Dataset
from crankline.sources.streams import Folder, Source, read_commit_stream
from crankline.sources.table import Table
from crankline.sources.versions import Batch

BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class Feed:
    """A streaming source with one job's checkpoint and trigger settings.

    The job resumes from `state_dir`, which must not be shared with other jobs. With a trigger `interval`, such as
    "1 second", the job runs until stopped; otherwise it processes all available data and exits.
    """

    spark: SparkSession
    source: Source
    state_dir: str
    interval: str | None = None

    def rows(self, dataset: Dataset = MESSAGES) -> DataFrame:
        """Return a new streaming DataFrame for the source. Branches that need identical batches must share one."""
        return self.source.stream(with_defaults(self.spark), dataset)

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call `handler` for each micro-batch of `stream_df`. The last batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # The query id is stored in the checkpoint, so it changes exactly when batch numbers reset.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(self._in_own_session(batch_df), Batch(query_id, batch_number))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()

    def follow(self, dataset: Dataset, handler: BatchHandler) -> StreamingQuery:
        """Call `handler` with a dataset's change feed, in which inserted rows have a `sign` of 1.

        If the source is a table, changes are read from its commits: deleted rows have a `sign` of -1, and
        compactions produce no rows.
        """
        if not (
            isinstance(self.source, Folder)
            and (table := dataset.table(self.spark, self.source.path)).exists()
        ):
            return self.start(self.rows(dataset).withColumn("sign", lit(1)), handler)

        def process_commits(commits: DataFrame, batch: Batch) -> None:
            versions = {row.version for row in commits.collect()}
            range_starts, range_ends = (
                sorted(v for v in versions if v + delta not in versions)
                for delta in (-1, 1)
            )
            handler(
                reduce(DataFrame.union, map(table.changes, range_starts, range_ends)),
                batch,
            )

        return self.start(
            read_commit_stream(self.spark, table.path, self.source.files_per_batch),
            process_commits,
        )

    def keep_updated(self, aggregate_df: DataFrame, view: Table) -> StreamingQuery:
        """Write a streaming aggregation to `view`, upserting only the rows changed by each batch."""

        def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
            if view.has_taken(batch):
                drain(batch_df)
            else:
                view.upsert(batch_df, batch)

        view.create()
        return self.start(aggregate_df, upsert_batch, "update")

    def _in_own_session(self, batch_df: DataFrame) -> DataFrame:
        """Rebind a micro-batch to this feed's session.

        Spark delivers batches in a cloned session that disables adaptive query execution, which skewed joins need.
        """
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        try:
            return self.spark.table(
                f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)


def drain(batch_df: DataFrame) -> None:
    """Consume a micro-batch without writing output.

    Spark commits a batch's state only if the batch is fully read, even when its output is already stored.
    """
    batch_df.write.format("noop").mode("append").save()
