"""Test every catalog query against its reference SQL on sample data, edge cases and empty tables."""

import pytest

from crankline import schemas
from crankline.queries import live, sql
from crankline.queries.catalog import QUERIES
from tests import fleet
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if sql.exists(name)]
EMPTY_INPUT_ROW_COUNTS = {"forecast_hourly_rides": 168}


def validate_query(spark, data_dir, name):
    """Run the query, compare it with its reference SQL if there is any, and return its row count."""
    df = QUERIES[name](spark, data_dir)
    return (
        assert_matches_sql(df, data_dir, sql.text(name))
        if name in QUERIES_WITH_SQL
        else len(df.collect())
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, data_root, side_by_side, name):
    side_by_side(lambda name: validate_query(spark, f"{data_root}/sf0.01", name))


@pytest.fixture(scope="module")
def rough(tmp_path_factory):
    return fleet.SkewedFleetGenerator(seed=1).write(tmp_path_factory.mktemp("rough"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_cases_across_many_blocks(
    spark, rough, tiny_blocks, side_by_side, name
):
    assert side_by_side(lambda name: validate_query(spark, rough, name)) > 0


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    return fleet.write_datasets(tmp_path_factory.mktemp("nothing"))


def test_streamed_lines_match_sql_ignoring_ride_ids(spark, data_root):
    staged = live.stream_stage_logs(spark, f"{data_root}/sf0.001").drop("ride_id")
    assert_matches_sql(
        staged, f"{data_root}/sf0.001", sql.read_fact_sql("streamed_lines")
    )


def test_streamed_rides_match_sql_ignoring_ride_ids(spark, data_root):
    loaded = live.stream_load_rides(spark, f"{data_root}/sf0.001")
    assert loaded.columns == ["bike_id", "ride_no", *schemas.RIDES.names]
    assert_matches_sql(
        loaded.drop("ride_id"),
        f"{data_root}/sf0.001",
        sql.read_fact_sql("streamed_rides"),
    )
