"""Test that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seekerlens.queries import estimates
from seekerlens.queries.catalog import all_queries
from tests.support import assert_frames_equal, run_reference_sql

QUERIES = all_queries()
EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ != estimates.__name__
]

# Maps query names to reference SQL names where the two differ.
SQL_DEFINITIONS = {
    "read_events_csv": "load_events_csv",
    "full_refresh": "refreshed_row_counts",
    "write_marts": "mart_row_counts",
    "rebuild_marts_after_stop": "mart_row_counts",
    "build_funnel_tables": "funnel_metrics",
    "build_user_tables": "kpi_summary",
    "build_cohort_tables": "cohort_retention",
    "build_retention_health": "retention_health",
    "build_application_table": "applications",
    "retention_report": "retention_matrix",
    "segment_report": "segment_kpis",
    "ghosting_report": "ghosting_churn_lift",
    "ltv_report": "ltv_at_risk",
    "stream_stage_events": "staged_deliveries",
    "stream_daily_unique_events": "daily_unique_events",
    "stream_feed_quality": "feed_quality",
    "stream_user_visits": "user_visits",
    "stream_user_activity": "user_activity",
    "stream_funnel_metrics": "funnel_metrics",
    "stream_weekly_active_applicants": "dated_weekly_applicants",
    "stream_ghosting_alerts": "ghosting_alerts",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_reference_sql(
        request.getfixturevalue(data), SQL_DEFINITIONS.get(name, name)
    )
    assert_frames_equal(results[name, data].result(), expected)
