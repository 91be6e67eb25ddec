"""Queries match their reference SQL, where available, on recorded and edge-case data."""

import pytest

from depthline.plans.timeline import ROWS_PER_SLICE_KEY
from depthline.queries import get_query_catalog, get_reference_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_query_catalog().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    expected = run_sql(get_reference_sql(query), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["level_changes", "subscriber_concurrency", "trailing_tick_stats"]
)
def test_splitting_skewed_minutes_preserves_results(spark, odd_dir, configure, name):
    configure(ROWS_PER_SLICE_KEY, 5)
    query = QUERIES_WITH_SQL[name]
    assert_same_rows(query(spark, odd_dir), run_sql(get_reference_sql(query), odd_dir))
