"""Tests against hand-calculated results for six users.

These catch logic errors shared by an operator and its reference SQL query.
"""

from datetime import datetime

import pytest

from seekerlens.operators import (
    conversion_time,
    funnel,
    ghosting,
    kpis,
    retention,
    trend,
    value,
)
from seekerlens.operators.dropouts import dropout_by_dimension, dropout_profiles
from seekerlens.operators.history import weekly_health_history
from seekerlens.operators.users import user_lifecycle_as_of, user_summary
from seekerlens.rules import Rules
from tests.support import (
    make_event,
    collect_single_record,
    rows,
    create_staged_events_df,
)

JOURNEYS = {
    # Completes the funnel and has the latest event in the log.
    ("A", "mobile", "organic"): (
        "01-01 09:00 session_start, 01-01 09:10 signup, 01-01 09:30 profile_complete, "
        "01-01 09:40 resume_upload, 01-01 10:00 job_search, 01-01 10:05 job_view, "
        "01-01 10:20 job_apply, 01-03 10:20 interview_invite, 01-08 09:00 job_search, "
        "01-29 09:00 job_view, 05-01 00:00 session_start"
    ),
    # Is ghosted without an explicit ghosting event. Two irrelevant jobs count as one.
    ("B", "desktop", "paid_ad"): (
        "01-02 09:00 session_start, 01-02 09:20 signup, 01-02 10:00 profile_complete, "
        "01-02 10:30 job_search, 01-02 10:35 irrelevant_job_shown, "
        "01-02 10:36 irrelevant_job_shown, 01-02 11:00 job_apply, 01-23 09:00 job_apply"
    ),
    # Signs up in the same second as the session starts.
    ("C", "tablet", "referral"): "01-07 23:00 session_start, 01-07 23:00 signup",
    # Searches out of funnel order, then again in order from another device and source.
    ("D", "mobile", "email"): (
        "01-08 09:00 job_search, 01-08 09:05 session_start, 01-08 09:10 signup, "
        "01-08 09:20 profile_complete"
    ),
    ("D", "desktop", "referral"): "01-08 09:30 job_search",
    # Has no session, and tenure is too short to count as churned.
    ("E", "mobile", "organic"): "04-20 12:00 job_apply",
    # Tenure rounds up to 90.0 days and idle time down to 30.0.
    ("F", "tablet", "paid_ad"): "02-01 01:00 session_start, 03-31 23:00 job_view",
}


@pytest.fixture(scope="module")
def events(spark):
    return create_staged_events_df(
        spark,
        (
            make_event(
                user_id, event_type, f"2024-{day} {time}", device=device, source=source
            )
            for (user_id, device, source), journey in JOURNEYS.items()
            for day, time, event_type in map(str.split, journey.split(", "))
        ),
    )


@pytest.fixture(scope="module")
def users(events):
    return user_summary(events)


@pytest.fixture(scope="module")
def first_touch(events):
    return funnel.funnel_first_touch(events)


@pytest.fixture(scope="module")
def cohorts(events):
    return retention.cohort_retention(retention.cohort_activity(events))


def test_per_user_metrics(users):
    columns = (
        "is_activated",
        "is_ghosted",
        "is_churned",
        "relevance_score",
        "engagement_segment",
    )
    assert rows(
        value.with_value(users), "user_id", *columns, value.VALUE, value.COST
    ) == [
        ("A", 1, 0, 0, 0.5, "high", 250, 10),
        ("B", 1, 1, 1, 2.0, "medium", 170, 50),
        ("C", 0, 0, 1, None, "low", 0, 30),
        ("D", 0, 0, 1, None, "medium", 0, 20),
        ("E", 0, 1, 0, None, "low", 70, 10),
        ("F", 0, 0, 0, 0.0, "low", 0, 50),
    ]


def test_funnel(events):
    metrics_df = funnel.funnel_filtered(events)
    dropoff_bands_df = funnel.funnel_dropoff_bands(metrics_df)
    columns = (
        "step_num",
        "users_reached",
        "conversion_rate_pct",
        "severity",
        "waterfall_band",
    )
    assert rows(dropoff_bands_df, *columns) == [
        (1, 5, 100.0, "low", None),
        (2, 3, 60.0, "medium", "high"),
        (3, 3, 100.0, "low", "low"),
        (4, 2, 66.7, "medium", "medium"),
        (5, 2, 100.0, "low", "low"),
        (6, 1, 50.0, "high", "high"),
    ]
    assert (
        collect_single_record(funnel.funnel_worst_step(metrics_df))["step_name"]
        == "interview_invite"
    )


@pytest.mark.parametrize(
    ("filters", "reached"),
    [
        ({"device": "desktop", "source": "email"}, [1, 1, 1, 0, 0, 0]),
        ({"source": "paid_ad"}, [2, 1, 1, 1, 1, 0]),
        ({"device": "x' OR '1'='1"}, [None] * 6),
    ],
)
def test_filters_select_users_not_events(events, filters, reached):
    counts = rows(
        funnel.funnel_filtered(events, **filters), "step_num", "users_reached"
    )
    assert counts == list(enumerate(reached, start=1))


def test_funnel_with_custom_steps(events):
    metrics_df = funnel.funnel_filtered(events, steps=["job_search", "job_view"])
    assert rows(metrics_df, "step_name", "users_reached") == [
        ("job_search", 3),
        ("job_view", 1),
    ]


def test_conversion_times(first_touch):
    durations_df = conversion_time.time_to_convert(first_touch)
    assert ("D", -20.0) in rows(durations_df, "user_id", "mins_profile_to_search")
    assert rows(conversion_time.time_to_convert_avg(durations_df)) == [
        (11.7, 23.3, 30.0, 25.0, 2.0)
    ]
    histogram_df = conversion_time.time_to_convert_histogram(
        durations_df, bins=3, quantile=1
    )
    assert rows(
        histogram_df.filter("transition = 'mins_session_to_signup'").drop("transition")
    ) == [
        (1, 5.0, 10.0, 1),
        (2, 10.0, 15.0, 1),
        (3, 15.0, 20.0, 1),
    ]


def test_dropouts(first_touch):
    profiles_df = dropout_profiles(first_touch)
    assert rows(profiles_df) == [
        ("apply_dropout", "desktop", "email", 1, 100.0),
        ("profile_dropout", "tablet", "referral", 1, 100.0),
        ("signup_dropout", "tablet", "paid_ad", 1, 100.0),
    ]
    apply_dropouts_df = dropout_by_dimension(profiles_df, stage="apply_dropout")
    assert rows(apply_dropouts_df, "dimension", "value") == [
        ("device", "desktop"),
        ("source", "email"),
    ]


def test_kpis(users):
    summary_df = kpis.kpi_summary(users)
    assert rows(summary_df) == [(6, 2, 33.3, 2, 66.7, 5, 3, 60.0, 0.833, 1, 2, 3)]
    health_df = kpis.platform_health(summary_df)
    assert rows(health_df, "health_score", "health_band", "relevance_band") == [
        (40.0, "poor", "good")
    ]
    assert dict(rows(kpis.aarrr_summary(users), "metric", "value")) == {
        "Acquisition": 6,
        "Activation": 2,
        "Retention": 2,
        "Referral": 1,
        "Revenue": 490,
    }
    assert rows(value.ltv_at_risk(value.user_ltv(users))) == [(490, 81.67, 240, 170)]


def test_segments_are_sorted_by_descending_engagement(users):
    sorted_rows = kpis.sort_by_engagement(kpis.segment_kpis(users)).collect()
    assert [(row.engagement_segment, row.churn_rate) for row in sorted_rows] == [
        ("high", 0.0),
        ("medium", 100.0),
        ("low", 33.3),
    ]


def test_ghosting(users):
    matrix_df = ghosting.ghosting_churn_matrix(users)
    assert rows(matrix_df) == [(0, 0, 1, 100.0), (1, 1, 1, 100.0)]
    assert rows(ghosting.ghosting_churn_lift(matrix_df)) == [
        (100.0, 0.0, 0.0, 100.0, 100.0)
    ]
    assert dict(rows(ghosting.applicant_pathway(users), "target_node", "users")) == {
        "Ghosted": 2,
        "Not Ghosted": 1,
        "Churned (post-ghost)": 1,
        "Retained (post-ghost)": 1,
        "Churned (no ghost)": 0,
        "Retained (no ghost)": 1,
    }


def test_north_star(events):
    weekly_trend_df = trend.north_star_trend(trend.weekly_active_applicants(events))
    columns = (
        "event_week",
        "weekly_active_applicants",
        "wow_growth_pct",
        "rolling_4w_avg",
    )
    assert rows(weekly_trend_df, *columns) == [
        ("2024-01", 2, None, 2.0),
        ("2024-02", 0, -100.0, 1.0),
        ("2024-04", 0, None, 0.7),
        ("2024-16", 0, None, 0.5),
    ]
    assert rows(trend.north_star_headline(weekly_trend_df)) == [
        ("2024-16", 0, None, 2, 0)
    ]


def test_retention(cohorts):
    assert rows(
        cohorts, "cohort_week", "week_number", "cohort_size", "retention_rate_pct"
    ) == [
        ("2024-01", 0, 3, 100.0),
        ("2024-01", 1, 3, 33.3),
        ("2024-01", 3, 3, 33.3),
        ("2024-01", 4, 3, 33.3),
        ("2024-02", 0, 1, 100.0),
        ("2024-05", 0, 1, 100.0),
        ("2024-05", 8, 1, 100.0),
        ("2024-16", 0, 1, 100.0),
    ]
    health_df = retention.retention_health(cohorts)
    assert rows(health_df, "retention_health", "week1_to_week4_decay") == [
        *[("Insufficient Data", None)] * 3,
        ("Moderate", 0.0),
    ]
    top_cohorts_df = retention.retention_top_cohorts(cohorts)
    assert set(rows(top_cohorts_df, "cohort_week")) == {("2024-01",), ("2024-05",)}


def test_health_labels_change_at_their_thresholds(spark):
    rates = (9.9, 10.0, 19.9, 20.0, 39.9, 40.0)
    retention_df = spark.createDataFrame(
        [(str(rate), 4, 1000, rate) for rate in rates],
        "cohort_week string, week_number int, cohort_size long, retention_rate_pct double",
    )
    labels = ("Critical", "Weak", "Weak", "Moderate", "Moderate", "Strong")
    health_df = retention.retention_health(retention_df)
    assert rows(health_df, "week4_retention", "retention_health") == list(
        zip(rates, labels)
    )


def test_lifecycle_as_of_excludes_later_events(events):
    pre_invite_df = user_lifecycle_as_of(events, datetime(2024, 1, 2, 9))
    assert rows(pre_invite_df) == [("A", 1.0, 0.9, 1, 1, 0), ("B", 0.0, 0.0, 0, 0, 0)]


def test_custom_rules_apply_to_all_metrics(events):
    rules = Rules.from_settings(
        {
            "churn": {"tenure_days": 10, "idle_days": 10},
            "engagement": {"high": 8},
            "health": {
                "activation": 0,
                "responsiveness": 0,
                "retention": 1,
                "relevance": 0,
            },
            "prices": {"application": 0.35, "cost_by_source": {}},
        }
    )
    users_df = user_summary(events, rules)
    summary_df = kpis.kpi_summary(users_df, rules)
    assert rows(summary_df, "churned_users", "churn_rate_pct") == [(5, 83.3)]
    assert collect_single_record(summary_df)["high_engagement_users"] == 2
    assert (
        collect_single_record(kpis.platform_health(summary_df, rules))["health_score"]
        == 16.7
    )
    assert (
        rows(weekly_health_history(events, rules), "week_start", "health_score")[-1][1]
        == 16.7
    )
    assert ("B", 30.7, 10) in rows(
        value.user_ltv(users_df, rules), "user_id", value.VALUE, value.COST
    )
