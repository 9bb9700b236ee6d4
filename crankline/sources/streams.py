"""Streaming sources: the fleet's Kafka topic or a landing directory of Parquet files."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, unix_micros

from crankline.functions import clock
from crankline.sources import files, versions
from crankline.sources.datasets import MESSAGES, Dataset

COMMITS_PER_BATCH = 1_000
# Kafka record header that holds the per-bike message sequence number.
OFFSET_HEADER = "msg_offset"

_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class Folder:
    """A source that streams Parquet files in modification-time order. `path` may also be a single file."""

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        if dataset.table(spark, self.path).exists():
            raise ValueError(
                f"{self.path} is a table, whose files repeat its rows. Follow its commits instead."
            )
        reader = spark.readStream.schema(dataset.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not files.is_file(spark, self.path):
            return reader.parquet(self.path)
        # Spark's file source rejects a single file path but accepts a glob that matches it.
        parent, _, name = files.qualify_path(spark, self.path).rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")


def read_commit_stream(
    spark: SparkSession, table_path: str, batch_size: int | None = None
) -> DataFrame:
    """Return a stream of a table's committed `version` numbers."""
    reader = spark.readStream.schema("number int").option(
        "maxFilesPerTrigger", batch_size or COMMITS_PER_BATCH
    )
    return reader.json(f"{table_path}/{versions.VERSIONS_DIR}/*.json").select(
        col("number").alias("version")
    )


@dataclass(frozen=True)
class Topic:
    """A Kafka topic keyed by bike ID. Requires Spark's Kafka connector on the classpath.

    A new stream starts at the latest offsets; restarts resume from the checkpoint. Setting `username`
    enables SASL PLAIN over TLS. `options` override the generated connector options.
    """

    servers: str
    name: str
    username: str | None = None
    password: str = field(default="", repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def connector_options(self) -> dict[str, str]:
        settings = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
        }
        if self.username:
            jaas_config = f"{_LOGIN_MODULE} required username={_quote(self.username)} password={_quote(self.password)};"
            settings |= {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": jaas_config,
            }
        return settings | self.options

    def stream(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        if dataset is not MESSAGES:
            raise ValueError(f"A topic carries bike messages, not {dataset.name}.")
        reader = spark.readStream.format("kafka").options(**self.connector_options())
        return parse_kafka_records(reader.option("includeHeaders", True).load())


Source = Folder | Topic


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Parse Kafka records into messages. Records without a numeric key share one negative bike ID per partition.

    If `OFFSET_HEADER` is missing, the Kafka offset is used instead. This preserves ordering, but bikes in
    a partition share its offsets, so gaps cannot be used to detect lost messages.
    """
    header_offset = get(
        F.filter("headers", lambda header: header["key"] == OFFSET_HEADER), 0
    )["value"]
    bike_id = coalesce(
        col("key").cast("string").try_cast("bigint"), -1 - col("partition")
    )
    return records.select(
        bike_id.alias("bike_id"),
        coalesce(header_offset.cast("string").try_cast("bigint"), "offset").alias(
            "msg_offset"
        ),
        clock.from_micros(unix_micros("timestamp")).alias("received_at"),
        col("value").alias("payload"),
    )


def _quote(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
