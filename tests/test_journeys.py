"""Tests for event sequences. Events are ordered per day, so these cases cross day boundaries."""

from datetime import datetime

from seekerlens.operators.journeys import (
    churn_exit_paths,
    event_transitions,
    count_user_transitions,
    user_sessions,
)
from seekerlens.operators.outreach import application_followups
from seekerlens.operators.users import user_summary
from seekerlens.plans.joins import ROWS_PER_SALT_BUCKET
from tests.support import make_event, offset_timestamp, rows, create_staged_events_df


def create_journey_df(spark, *event_specs):
    """Create one user's staged events in March 2024 from "day hour type" strings."""
    parsed_specs = map(str.split, event_specs)
    event_records = (
        make_event("u", event_type, f"2024-03-{day} {hour}:00")
        for day, hour, event_type in parsed_specs
    )
    return create_staged_events_df(spark, event_records)


def make_march_datetime(day, hour):
    return datetime(2024, 3, day, hour)


def test_session_continues_until_next_session_start(spark):
    events_df = create_journey_df(
        spark,
        "01 08 job_view",
        "01 09 job_search",
        "01 09 session_start",
        "01 09 session_start",
        "03 10 job_view",
        "09 07 job_apply",
        "09 08 interview_invite",
        "09 09 session_start",
        "09 10 session_start",
    )
    assert rows(user_sessions(events_df)) == [
        ("u", 1, make_march_datetime(1, 9), make_march_datetime(9, 7), 5, 1, 1, 1),
        ("u", 2, make_march_datetime(9, 9), make_march_datetime(9, 9), 1, 0, 0, 0),
        ("u", 3, make_march_datetime(9, 10), make_march_datetime(9, 10), 1, 0, 0, 0),
    ]


def test_transitions_span_days_and_ignore_duplicates(spark):
    events_df = create_journey_df(
        spark, "01 09 b", "01 09 a", "01 09 a", "05 09 b", "09 09 a", "09 10 b"
    )
    assert rows(event_transitions(events_df)) == [
        ("a", "b", 2, 1, 100.0),
        ("b", "a", 1, 1, 50.0),
        ("b", "b", 1, 1, 50.0),
    ]


def test_journey_is_truncated_at_first_goal_event(spark):
    events_df = create_journey_df(
        spark, "01 09 a", "02 09 b", "02 10 goal", "02 11 a", "03 09 goal", "04 09 b"
    )
    assert rows(count_user_transitions(events_df, ending_at="goal")) == [
        ("u", "a", "b", 1),
        ("u", "b", "goal", 1),
        ("u", "goal", None, 1),
    ]


def test_exit_path_of_skewed_user_is_merged_across_salt_buckets(spark):
    seconds = range(2 * ROWS_PER_SALT_BUCKET)
    event_records = [
        make_event("busy", "job_view", offset_timestamp("2024-01-01", seconds=n))
        for n in seconds
    ]
    exit_events = {
        "a": "2024-01-02 09:00",
        "c": "2024-01-03 09:00",
        "b": "2024-01-03 09:00",
    }
    event_records += [
        make_event("busy", event_type, created_at)
        for event_type, created_at in exit_events.items()
    ] * 5
    event_records += [
        make_event("brief", "job_apply", "2024-01-01 09:00"),
        make_event("on", "a", "2024-09-01 09:00"),
    ]
    events_df = create_staged_events_df(spark, event_records)
    assert rows(churn_exit_paths(events_df, user_summary(events_df))) == [
        (0, "a", "b", "c", 1, 100.0),
        (1, None, None, "job_apply", 1, 100.0),
    ]


def test_followups_are_due_only_without_timely_response(spark):
    events_df = create_journey_df(
        spark,
        "01 09 job_apply",
        "06 08 job_apply",
        "06 09 job_apply",
        "09 09 interview_invite",
        "09 09 job_apply",
        "09 10 job_apply",
        "12 09 job_view",
    )
    assert rows(application_followups(events_df).drop("user_id")) == [
        (make_march_datetime(1, 9), make_march_datetime(9, 9), True, True),
        (make_march_datetime(6, 8), make_march_datetime(9, 9), True, False),
        (make_march_datetime(6, 9), make_march_datetime(9, 9), False, False),
        (make_march_datetime(9, 9), None, True, False),
        (make_march_datetime(9, 10), None, False, False),
    ]
