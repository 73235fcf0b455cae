"""Compare each built-in query with its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from docklake import plans
from docklake.plans import sql
from tests.awkward_tables import write_skewed_town
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql

QUERIES = plans.get_query_registry()

QUERIES_WITHOUT_SQL = {
    *(
        "approx_distinct_reports",
        "approx_dominant_stations",
        "approx_report_lag_quantiles",
    ),
    *(
        "availability_forecast",
        "rebalancing_plan",
        "station_usage_clusters",
        "stockout_risk",
        "trip_flow_inference",
    ),
}
"""Approximate and model-based queries. The sketch and model tests cover them on typical and edge-case tables."""


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample, awkward, empty
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since one query on such small tables leaves most cores idle."""
    data_dirs = {
        "sample": sample,
        "awkward": awkward,
        "empty": empty,
        "as_if_large": awkward,
    }
    no_broadcast_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        no_broadcast_session.conf.set(key, value)

    def check_query(tables: str, name: str) -> None:
        result_df = QUERIES[name](
            no_broadcast_session if tables == "as_if_large" else spark,
            data_dirs[tables],
        )
        if name in QUERIES_WITHOUT_SQL:
            assert result_df.isEmpty()
        else:
            assert_matches_sql(result_df, sql.get_query_sql(name), data_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            inheritable_thread_target(spark)(check_query), **case
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("tables", ["awkward", "as_if_large", "sample", "empty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
@pytest.mark.parametrize("tables", ["empty"])
def test_approximate_and_model_queries_return_no_rows_for_empty_input(
    comparisons, tables, name
):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "name", ["empty_station_fallback", "nearest_stations", "station_walk_clusters"]
)
def test_spatial_queries_are_exact_on_skewed_data(spark, tmp_path, name):
    data_dir = write_skewed_town(tmp_path)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), sql.get_query_sql(name), data_dir
    )


def test_every_exact_query_has_reference_sql():
    assert set(sql.names()) == set(QUERIES) - QUERIES_WITHOUT_SQL


def test_docs_list_every_query_with_its_docstring():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs_text
    ] == []
