import random
from itertools import product

import pytest

from seekerlens.functions.times import DAY
from seekerlens.operators import stored_funnels
from seekerlens.operators.stored_funnels import custom_funnels, windowed_funnels
from tests.support import (
    make_event,
    create_input_df,
    offset_timestamp,
    rows,
    create_staged_events_df,
)

START_TIME = "2024-03-01 00:00:00"


def create_funnel_definitions_df(spark, *funnels):
    """Create funnel definitions, using each character of a funnel's name as one step's event type."""
    steps = (
        {"funnel_name": funnel, "step_num": step_num, "event_type": event_type}
        for funnel in funnels
        for step_num, event_type in enumerate(funnel, start=1)
    )
    return create_input_df(spark, "funnel_steps", steps)


def create_journey_events_df(spark, journeys):
    return create_staged_events_df(
        spark,
        (
            make_event(
                str(user_id),
                event_type,
                offset_timestamp(START_TIME, seconds=offset_seconds),
            )
            for user_id, journey in enumerate(journeys)
            for offset_seconds, event_type in journey
        ),
    )


def collect_users_reached(funnel_df):
    return [
        count
        for *_, count in rows(funnel_df, "funnel_name", "step_num", "users_reached")
    ]


def has_step_sequence(journey, steps, window_seconds):
    """Check by brute force whether the steps occur in strict time order within the window."""
    offsets_per_step = (
        [offset_seconds for offset_seconds, event_type in journey if event_type == step]
        for step in steps
    )
    return any(
        list(sequence) == sorted(set(sequence))
        and sequence[-1] - sequence[0] <= window_seconds
        for sequence in product(*offsets_per_step)
    )


def test_windowed_funnels_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(stored_funnels, "FUNNELS_PER_PASS", 3)
    rng = random.Random(3)
    journeys = [
        [(rng.randrange(60), rng.choice("abc")) for _ in range(rng.randrange(25))]
        for _ in range(200)
    ]
    funnels = ("a", "aaa", "abab", "abc", "cxa")
    expected = [
        sum(
            has_step_sequence(journey, funnel[: step_index + 1], 10)
            for journey in journeys
        )
        for funnel in funnels
        for step_index in range(len(funnel))
    ]
    result = windowed_funnels(
        create_journey_events_df(spark, journeys),
        create_funnel_definitions_df(spark, *funnels),
        window_seconds=10,
    )
    assert collect_users_reached(result) == expected


def test_window_end_is_inclusive(spark):
    journeys = [[(0, "a"), (14 * DAY + extra_seconds, "b")] for extra_seconds in (0, 1)]
    assert collect_users_reached(
        windowed_funnels(
            create_journey_events_df(spark, journeys),
            create_funnel_definitions_df(spark, "ab"),
        )
    ) == [2, 1]


def test_only_windowed_funnels_count_later_attempts(spark):
    events = create_journey_events_df(spark, [[(0, "b"), (1, "a"), (2, "b"), (3, "a")]])
    assert collect_users_reached(
        custom_funnels(events, create_funnel_definitions_df(spark, "aba"))
    ) == [1, 0, 0]
    assert collect_users_reached(
        windowed_funnels(events, create_funnel_definitions_df(spark, "aba"))
    ) == [1, 1, 1]


@pytest.mark.parametrize("evaluate", [custom_funnels, windowed_funnels])
def test_supports_funnel_with_seventy_steps(spark, evaluate):
    funnel = "".join(chr(ord("一") + step_index) for step_index in range(70))
    events = create_journey_events_df(
        spark, [list(enumerate(funnel)), list(enumerate(funnel[:65]))]
    )
    assert (
        collect_users_reached(
            evaluate(events, create_funnel_definitions_df(spark, funnel))
        )
        == [2] * 65 + [1] * 5
    )
