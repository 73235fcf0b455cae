"""Check physical plans for scalability problems that running on small inputs would not reveal."""

import re

import pytest
from pyspark.sql.functions import col

from docklake import plans
from docklake.feeds import ALL_FEEDS
from docklake.operators.decode import decode_to_rows
from docklake.sources.dataset import Dataset
from tests.support import CLUSTER_LIKE_CONF, configured, get_query_plan

QUERIES = plans.get_query_registry()


@pytest.fixture
def plan(spark, sample):
    with configured(spark, CLUSTER_LIKE_CONF):
        yield lambda name: get_query_plan(QUERIES[name](spark, sample))


def get_scanned_columns(plan_text: str, table: str) -> list[set[str]]:
    """Return the columns read by each scan of the table."""
    schemas = re.findall(
        rf"/{table}\.parquet\].*?ReadSchema: struct<(.*?)>\n", plan_text, re.DOTALL
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda feed: feed.name)
def test_filtered_decode_parses_once_without_shuffles_or_python_udfs(
    spark, sample, feed
):
    decoded_df = decode_to_rows(Dataset(spark, sample).polls(feed), feed)
    plan_text = get_query_plan(decoded_df.filter(col(feed.fields[1].name).isNotNull()))
    assert (
        plan_text.count("from_json(StructField(docklake_items")
        == plan_text.count("parseJson(")
        == 1
    )
    assert not re.search("Exchange|Python|Arrow", plan_text)


def test_failed_deliveries_query_prunes_body_column(plan):
    assert "body" not in plan("failed_deliveries")


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("station_daily_flows", 2),
        ("rebalancing_events", 2),
        ("status_ten_minute_grid", 2),
        ("station_weekly_profile", 3),
    ],
)
def test_bike_count_reports_scan_once_with_column_pruning_and_filter_pushdown(
    plan, name, most_shuffles
):
    plan_text = plan(name)
    assert get_scanned_columns(plan_text, "station_status") == [
        {"station_id", "num_bikes_available", "_extracted_at"}
    ]
    assert "GreaterThanOrEqual(num_bikes_available,0)" in plan_text
    assert count_shuffles(plan_text) <= most_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "records_per_payload",
        "feed_health_daily",
        "frozen_feed_runs",
        "feed_schema_drift",
    ],
)
def test_feed_reports_do_not_shuffle_response_bodies(plan, name):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan(name), re.MULTILINE
    )
    assert shuffle_inputs and not any(
        re.search(r"\b(body|document)#", columns) for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "availability_anomalies",
            "busiest_stations",
            "orphan_keys",
            "region_availability_now",
        ),
        *(
            "region_bikes_in_use",
            "region_daily_rollup",
            "station_outage_episodes",
            "weather_turnover_regression",
        ),
    ],
)
def test_reports_avoid_unbounded_broadcasts_cross_joins_and_single_partitions(
    plan, name
):
    plan_text = plan(name)
    assert not re.search(
        "NestedLoop|CartesianProduct|SinglePartition|Python", plan_text
    )
    bounded_hot_keys_pattern = r"\[_hot_key#\d+, _salts#\d+\]"
    for columns in re.findall(
        r"^\(\d+\) BroadcastExchange\nInput \[\d+\]: (.*)", plan_text, re.MULTILINE
    ):
        assert re.fullmatch(bounded_hot_keys_pattern, columns)
