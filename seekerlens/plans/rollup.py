"""Per-user rollups built from measures that support partial aggregation."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import ColumnOrName, flag


class Measure(NamedTuple):
    """A named min, max or sum aggregate.

    All three merge partial results with the same function and use constant memory. An account
    with billions of events therefore reduces to one row per input task before any shuffle, and
    the same definition works for batch jobs, incremental updates and streaming.
    """

    name: str
    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName


def first_event_time(name: str, condition: Column) -> Measure:
    """Return a measure for the earliest timestamp of events matching `condition`."""
    return Measure(name, F.min, F.when(condition, F.col("created_at")))


def any_event(name: str, condition: Column) -> Measure:
    """Return a measure that is 1 if any event matches `condition`, else 0."""
    return Measure(name, F.max, flag(condition))


def event_count(name: str, condition: Column | None = None) -> Measure:
    """Return a measure that counts events matching `condition`, or all events if it is omitted."""
    return Measure(name, F.sum, F.lit(1) if condition is None else flag(condition))


FIRST_SEEN = Measure("first_seen_at", F.min, "created_at")
LAST_ACTIVE = Measure("last_active_at", F.max, "created_at")


def measure_aggregates(measures: Iterable[Measure]) -> list[Column]:
    """Return aggregate expressions that compute the measures from events."""
    return [measure.combine(measure.value).alias(measure.name) for measure in measures]


def merge_aggregates(measures: Iterable[Measure]) -> list[Column]:
    """Return aggregate expressions that merge partial results stored under each measure's name."""
    return [measure.combine(measure.name).alias(measure.name) for measure in measures]


def min_measures(columns: Iterable[str]) -> list[Measure]:
    """Return a min measure per column (ignoring nulls), to pick one device or source per user."""
    return [Measure(column, F.min, column) for column in columns]


def aggregate_per_user(
    events: DataFrame, measures: Sequence[Measure], dimensions: Sequence[str] = ()
) -> DataFrame:
    """Return one row per user with the minimum of each dimension, followed by the measures.

    Taking the min of a string forces a sort aggregate. Grouping by the dimensions first keeps a
    hash aggregate for the pass over the events, so only a few rows per user are sorted.
    """
    partials = events.groupBy("user_id", *dimensions).agg(*measure_aggregates(measures))
    if not dimensions:
        return partials
    return partials.groupBy("user_id").agg(
        *merge_aggregates([*min_measures(dimensions), *measures])
    )
