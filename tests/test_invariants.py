"""Tests for invariants that hold for any event log."""

import pytest

from seekerlens.operators import funnel, growth, journeys, kpis, retention, trend
from seekerlens.operators.history import weekly_health_history
from seekerlens.operators.outreach import application_followups
from seekerlens.operators.staging import filter_timestamped_events
from seekerlens.operators.users import user_summary
from seekerlens.queries import inputs
from tests.support import assert_frames_equal, rows


@pytest.fixture(scope="module")
def events(spark, awkward_dir):
    return inputs.events(spark, awkward_dir)


@pytest.mark.parametrize(
    "operator",
    [
        funnel.funnel_first_touch,
        trend.weekly_active_applicants,
        retention.cohort_activity,
        growth.weekly_growth_accounting,
        journeys.event_transitions,
        application_followups,
    ],
)
def test_result_is_invariant_to_duplicates_and_repartitioning(events, operator):
    assert_frames_equal(operator(events.union(events).repartition(7)), operator(events))


def test_cohort_funnels_sum_to_overall_funnel(events):
    totals_df = funnel.funnel_by_cohort(events).groupBy("step_num").sum("users_reached")
    assert rows(totals_df) == rows(
        funnel.funnel_filtered(events), "step_num", "users_reached"
    )


def test_latest_health_history_week_matches_current_health(events):
    columns = (*kpis.HEALTH_INPUTS, "health_score")
    current_health_df = kpis.platform_health(
        kpis.kpi_summary(user_summary(filter_timestamped_events(events)))
    )
    _, *latest_week = rows(weekly_health_history(events), "week_start", *columns)[-1]
    assert [tuple(latest_week)] == rows(current_health_df, *columns)
