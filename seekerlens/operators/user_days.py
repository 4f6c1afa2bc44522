"""Daily user rollup, from which all per-user tables can be derived without rescanning events.

Every measure is mergeable, so the union of two rollups is a valid rollup of their combined
events.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import is_set, is_event_type
from seekerlens.functions.times import week_label
from seekerlens.operators import retention, trend
from seekerlens.operators.funnel import step_time_measures
from seekerlens.operators.users import (
    activity_measures,
    latest_activity,
    summarize_activity,
)
from seekerlens.plans.rollup import (
    Measure,
    any_event,
    measure_aggregates,
    merge_aggregates,
    aggregate_per_user,
)
from seekerlens.rules import DEFAULT_RULES, Rules
from seekerlens.vocabulary import DIMENSIONS, JOB_SEARCH

_GRAIN = ("user_id", "event_date", *DIMENSIONS)


def user_days(events: DataFrame) -> DataFrame:
    """Aggregate by user, day, device and source. Events without a timestamp get a null date."""
    return events.groupBy(*_GRAIN).agg(*measure_aggregates(_measures()))


def merge_events(days: DataFrame, events: DataFrame) -> DataFrame:
    """Merge `events` into the existing daily rollup `days`."""
    return (
        days.unionByName(user_days(events))
        .groupBy(*_GRAIN)
        .agg(*merge_aggregates(_measures()))
    )


def funnel_first_touch(days: DataFrame) -> DataFrame:
    """Compute `funnel.funnel_first_touch` from the daily rollup."""
    return _aggregate_per_user(days, step_time_measures())


def user_summary(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute `users.user_summary` from the daily rollup."""
    return summarize_activity(
        _aggregate_per_user(days, activity_measures()), rules, latest_activity(days)
    )


def cohort_activity(days: DataFrame) -> DataFrame:
    """Compute `retention.cohort_activity` from the rollup, using `first_seen_at` as event time."""
    return retention.cohort_activity(
        days.withColumnRenamed("first_seen_at", "created_at")
    )


def north_star_trend(days: DataFrame) -> DataFrame:
    """Compute `trend.north_star_trend` from the daily rollup."""
    user_weeks = (
        days.filter(is_set("did_search") | is_set("did_apply"))
        .groupBy(week_label("event_date").alias("event_week"), "user_id")
        .agg(F.max("did_search").alias("searched"), F.max("did_apply").alias("applied"))
    )
    return trend.north_star_trend(trend.weekly_totals(user_weeks))


@cache
def _measures() -> tuple[Measure, ...]:
    return (
        *activity_measures(),
        *step_time_measures(),
        any_event("did_search", is_event_type(JOB_SEARCH)),
    )


def _aggregate_per_user(days: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    rollup_measures = [measure._replace(value=measure.name) for measure in measures]
    return aggregate_per_user(days, rollup_measures, DIMENSIONS)
