"""Bulk JDBC reads and writes for the database that backs the lookup service and dashboards."""

from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crankline.session import is_local_mode
from crankline.sources import files
from crankline.sources.datasets import Dataset

JDBC_URL_KEY = "spark.crankline.jdbc.url"

# Number of equal-width buckets in the database-side key histogram used to balance read partitions.
_NUM_KEY_RANGES = 4_096
_SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


@dataclass(frozen=True)
class Database:
    """A JDBC database with concurrency capped at `connections`. `options` are passed to Spark's JDBC source."""

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database specified by `JDBC_URL_KEY` in the session config."""
        return cls(spark, spark.conf.get(JDBC_URL_KEY))

    @classmethod
    def embedded(cls, spark: SparkSession, db_dir: str) -> "Database":
        """Return a database using Spark's bundled Derby. It opens no port, so only this process can access it."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors cannot reach an embedded database; set {JDBC_URL_KEY}."
            )
        path = urlparse(files.qualify_path(spark, db_dir)).path
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:{path};create=true")

    def write(self, table: str, df: DataFrame, mode: str = "append") -> None:
        """Write `df` in one transaction per connection. If the table exists, `mode` selects append, replace or fail."""
        if mode not in _SAVE_MODES:
            raise ValueError(f"mode must be one of {tuple(_SAVE_MODES)}, not {mode!r}")
        options = self._options(numPartitions=self.connections, batchsize=10_000)
        df.write.jdbc(self.url, table, _SAVE_MODES[mode], options)

    def index(self, table: str, dataset: Dataset) -> None:
        """Create an index on the key column that `read` partitions by."""
        self._run(
            f'CREATE INDEX {table.rpartition(".")[2]}_key ON {table} ("{dataset.key[0]}")'
        )

    def swap_in(self, staging_table: str, table: str) -> None:
        """Replace `table` with `staging_table` in one transaction, so readers never see partial data."""
        # Not every database supports DROP TABLE IF EXISTS, so first create an empty table if it is missing.
        empty_df = self.spark.read.jdbc(
            self.url, staging_table, properties=self._options()
        ).limit(0)
        empty_df.write.jdbc(self.url, table, "ignore", self._options())
        rename_sql = (
            f"RENAME TABLE {staging_table}"
            if ":derby:" in self.url
            else f"ALTER TABLE {staging_table} RENAME"
        )
        self._run(f"DROP TABLE {table}", f"{rename_sql} TO {table.rpartition('.')[2]}")

    def read(self, table: str, dataset: Dataset) -> DataFrame:
        """Read the table, cast to the dataset's schema. Each connection reads a key range with a similar row count."""
        key = f'"{dataset.key[0]}"'
        predicates = ["1 = 1"]
        if bounds := self._quantiles(table, key):
            inner_predicates = [
                f"{key} >= {lower} AND {key} < {upper}"
                for lower, upper in pairwise(bounds)
            ]
            predicates = [
                f"{key} IS NULL OR {key} < {bounds[0]}",
                *inner_predicates,
                f"{key} >= {bounds[-1]}",
            ]
        df = self.spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties=self._options(fetchsize=10_000),
        )
        return df.select(
            *[col(column.name).cast(column.dataType) for column in dataset.schema]
        )

    def _quantiles(self, table: str, key: str) -> list[int]:
        def run_query(sql: str) -> list:
            return self.spark.read.jdbc(
                self.url, f"({sql}) answer", properties=self._options()
            ).collect()

        ((low, high, total),) = run_query(
            f"SELECT MIN({key}) AS low, MAX({key}) AS high, COUNT({key}) AS total FROM {table}"
        )
        if not total:
            return []
        bucket_width = (high - low) // _NUM_KEY_RANGES + 1
        buckets_sql = f"SELECT {key}, {key} / {bucket_width} AS stretch FROM {table} WHERE {key} IS NOT NULL"
        histogram_sql = f"SELECT MIN({key}) AS low, COUNT(*) AS total FROM ({buckets_sql}) placed GROUP BY stretch"
        bounds, cumulative_count = {}, 0
        for first_key, count in sorted(run_query(histogram_sql)):
            bounds.setdefault(cumulative_count * self.connections // total, first_key)
            cumulative_count += count
        return list(bounds.values())[1:]

    def _run(self, *statements: str) -> None:
        """Run `statements` in one transaction on a direct connection, as Spark's JDBC source only transfers rows."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _options(self, **options: int) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            **{name: str(value) for name, value in options.items()},
            **self.options,
        }
