"""Helpers for building per-user features from a time window of events."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import is_event_type
from seekerlens.functions.times import seconds_between
from seekerlens.operators.staging import filter_timestamped_events
from seekerlens.operators.users import latest_activity
from seekerlens.plans.joins import salted_join
from seekerlens.plans.lineage import materialize
from seekerlens.plans.rollup import (
    FIRST_SEEN,
    LAST_ACTIVE,
    Measure,
    any_event,
    event_count,
    aggregate_per_user,
)
from seekerlens.vocabulary import KNOWN_EVENT_TYPES, KNOWN_DEVICES, KNOWN_SOURCES


def align_to_first_event(events: DataFrame) -> DataFrame:
    """Apply `align_to_reference_time` with each user's first event as the reference time."""
    measures = [FIRST_SEEN, LAST_ACTIVE, event_count("total_events")]
    return align_to_reference_time(
        events,
        materialize(aggregate_per_user(filter_timestamped_events(events), measures)),
        FIRST_SEEN.name,
    )


def align_to_reference_time(
    events: DataFrame, activity: DataFrame, reference_col: str
) -> DataFrame:
    """Align timestamped events to each user's reference time, `reference_col` in `activity`.

    `age` is the seconds from the reference time to the event, and `observed` the seconds to the end
    of the log. Users with a null reference time are dropped. A window function would send all of an
    account's events to one task, so a salted join is used to avoid skew.
    """
    events = filter_timestamped_events(events).select(
        "user_id", "created_at", "event_type", "device", "source"
    )
    observed = seconds_between(reference_col, latest_activity(activity)).alias(
        "observed"
    )
    reference_times = activity.filter(F.col(reference_col).isNotNull()).select(
        "user_id", "total_events", F.col(reference_col).alias("anchor_at"), observed
    )
    return salted_join(events, reference_times, "user_id", "total_events").withColumn(
        "age", seconds_between("anchor_at", "created_at")
    )


def counts_by_type(condition: Column, without: str | None = None) -> list[Measure]:
    """Return ``n_<type>`` measures that count the events of each known type matching `condition`.

    Use `without` to exclude a type that can never match, as a constant feature prevents
    convergence.
    """
    event_types = (kind for kind in KNOWN_EVENT_TYPES if kind != without)
    return [
        event_count(f"n_{kind}", condition & is_event_type(kind))
        for kind in event_types
    ]


def channel_flags(condition: Column) -> list[Measure]:
    """Return flags for the known devices and sources seen in events matching `condition`."""
    known_values = {"device": KNOWN_DEVICES, "source": KNOWN_SOURCES}
    return [
        any_event(f"via_{value}", condition & (F.col(dimension) == value))
        for dimension, values in known_values.items()
        for value in values
    ]


def log1p_features(measures: Iterable[Measure]) -> list[Column]:
    """Return ln(1 + value) for each measure, so that bots do not dominate training."""
    return [F.log1p(measure.name) for measure in measures]


def binary_features(measures: Iterable[Measure]) -> list[Column]:
    """Return an indicator for each measure: 1 if it is positive, otherwise 0."""
    return [F.sign(measure.name) for measure in measures]
