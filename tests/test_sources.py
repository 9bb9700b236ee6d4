"""Test the Kafka source, warehouse, database and shared scratch directory."""

import math
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from crankline import schemas, session
from crankline.sources import streams
from crankline.sources.database import Database
from crankline.sources.datasets import RIDERS, RIDES
from tests import fleet
from tests.comparing import assert_same_rows


def test_kafka_source_uses_sasl_only_when_username_is_set():
    # The broker address and credentials are dummy test values.
    plain = streams.Topic(
        "broker.example:9092", "bikes", options={"startingOffsets": "earliest"}
    )
    secured = streams.Topic("broker.example:9092", "bikes", "reader", 'made"up')
    assert plain.connector_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "bikes",
        "startingOffsets": "earliest",
    }
    options = secured.connector_options()
    assert (options["startingOffsets"], options["kafka.security.protocol"]) == (
        "latest",
        "SASL_SSL",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        r'required username="reader" password="made\"up";'
    )
    assert "made" not in repr(secured)


def test_parses_kafka_records_into_messages(spark):
    sent_at = datetime(2024, 1, 30, 7, tzinfo=UTC)
    records = spark.createDataFrame(
        [
            (b"17", b"a", 0, 900, sent_at, [("other", b"1"), ("msg_offset", b"5")]),
            (None, b"b", 2, 6, sent_at, None),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key string, value binary>>",
    )
    messages = streams.parse_kafka_records(records)
    assert messages.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert_same_rows(
        messages, [(17, 5, fleet.MORNING, b"a"), (-3, 6, fleet.MORNING, b"b")]
    )


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return Database.embedded(spark, str(tmp_path_factory.mktemp("derby") / "database"))


def test_database_write_modes(spark, database):
    rides = fleet.make_dataframe(spark, [fleet.ride(1, 1)], schemas.RIDES)
    database.write("rides", rides, "fail")
    database.write("rides", rides, "append")
    with pytest.raises(AnalysisException):
        database.write("rides", rides, "fail")
    assert database.read("rides", RIDES).count() == 2
    database.write("rides", rides, "replace")
    assert database.read("rides", RIDES).count() == 1


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (session.new_scratch_path(spark, "job") for _ in range(2))
    assert first != second and first.startswith(
        spark.conf.get(session.CHECKPOINT_DIR_KEY)
    )


def test_external_session_gets_tuning_defaults_only_for_unset_keys(spark, data_root):
    external_session = spark.newSession()
    for key in session.TUNING_CONF:
        external_session.conf.unset(key)
    external_session.conf.set("spark.sql.adaptive.enabled", "false")
    RIDES.read_in(external_session, f"{data_root}/sf0.001")
    effective_conf = {
        key: external_session.conf.get(key) for key in session.TUNING_CONF
    }
    assert effective_conf == session.TUNING_CONF | {
        "spark.sql.adaptive.enabled": "false"
    }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.new_scratch_path(stub_session, "job")
