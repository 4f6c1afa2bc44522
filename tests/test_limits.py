"""Tests for boundary conditions that the generated event log does not cover."""

import pytest

from seekerlens.operators.conversion_time import (
    time_to_convert,
    time_to_convert_trimmed,
)
from seekerlens.operators.decay import cohort_decay
from seekerlens.operators.funnel import funnel_first_touch
from seekerlens.operators.retention import cohort_activity
from tests.support import make_event, offset_timestamp, rows, create_staged_events_df

MONDAY = "2024-01-01"


@pytest.mark.parametrize(
    ("minutes", "kept"),
    [([7], 1), (range(1, 21), 19), (range(1, 22), 20), ([*range(1, 20), 19], 20)],
    ids=["alone", "between two places", "exactly on a place", "tied with the limit"],
)
def test_trimming_keeps_values_up_to_95th_percentile(spark, minutes, kept):
    event_records = [
        make_event(str(user), event_type, offset_timestamp(MONDAY, minutes=offset))
        for user, duration in enumerate(minutes)
        for event_type, offset in (("session_start", 0), ("signup", duration))
    ]
    trimmed_df = time_to_convert_trimmed(
        time_to_convert(
            funnel_first_touch(create_staged_events_df(spark, event_records))
        )
    )
    assert rows(trimmed_df, "minutes") == [
        (duration,) for duration in sorted(minutes)[:kept]
    ]


@pytest.mark.parametrize(("last_day", "decay"), [(14, []), (15, [(1, 2, 100.0)])])
def test_cohort_week_is_complete_once_fully_observed_for_newest_member(
    spark, last_day, decay
):
    signup_days = {"first": 0, "newest": 2, "stranger": last_day}
    event_records = [
        make_event(user, "signup", offset_timestamp(MONDAY, days=day))
        for user, day in signup_days.items()
    ]
    decay_df = cohort_decay(
        cohort_activity(create_staged_events_df(spark, event_records))
    )
    assert rows(decay_df, "week_number", "users_lost", "drop_pp") == decay


@pytest.mark.parametrize("steps", [[], ["signup", "signup"]])
def test_strict_funnel_rejects_empty_or_duplicate_steps(spark, steps):
    with pytest.raises(ValueError, match="steps that all differ"):
        funnel_first_touch(create_staged_events_df(spark, []), steps)
