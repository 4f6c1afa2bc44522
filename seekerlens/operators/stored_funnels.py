"""Funnels that analysts define in a table of `funnel_name`, `step_num` and `event_type`.

Definitions are treated as configuration and compiled into column expressions, so one pass over
the events evaluates many funnels without duplicating events per funnel.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import groupby, islice, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.functions.labels import first_match, is_event_type
from seekerlens.functions.rounding import pct
from seekerlens.functions.times import DAY
from seekerlens.operators.staging import filter_timestamped_events
from seekerlens.plans.rollup import first_event_time, aggregate_per_user

# Keeps the plan narrow enough for code generation. Additional funnels require extra passes.
FUNNELS_PER_PASS = 16

Funnels = Mapping[str, list[str]]


def custom_funnels(events: DataFrame, definitions: DataFrame) -> DataFrame:
    """Compute users reached and conversion rate per step, using strict first-touch ordering.

    A step that repeats an event type is unreachable, as first-touch times must strictly increase.
    """
    return _evaluate_funnels(definitions, partial(_strict_depths, events))


def windowed_funnels(
    events: DataFrame, definitions: DataFrame, window_seconds: int = 14 * DAY
) -> DataFrame:
    """Compute users reached and conversion rate per step, counting any attempt.

    A user reaches a step if any sequence of their events matches the steps up to it, has strictly
    increasing timestamps and fits within the conversion window.
    """
    if window_seconds < 1:
        raise ValueError("The conversion window must be at least one second.")
    return _evaluate_funnels(
        definitions, partial(_windowed_depths, events, window_seconds)
    )


def _evaluate_funnels(
    definitions: DataFrame, depth_fn: Callable[[Funnels], DataFrame]
) -> DataFrame:
    """Count users per step, using `depth_fn` to get each user's completed steps per funnel."""
    step_window = Window.partitionBy("funnel_name").orderBy("step_num")
    steps = definitions.withColumn("depth", F.row_number().over(step_window))
    empty_depths = steps.select("funnel_name", "depth").filter(F.lit(False))
    depths = reduce(
        DataFrame.union, map(depth_fn, _batch_funnels(definitions)), empty_depths
    )
    depth_counts = depths.groupBy("funnel_name", "depth").agg(
        F.count("*").alias("stopped")
    )
    forward_window = step_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    previous_step_users = F.coalesce(
        F.lag("users_reached").over(step_window), "users_reached"
    )
    return (
        steps.join(depth_counts, ["funnel_name", "depth"], "left")
        .withColumn(
            "users_reached", F.coalesce(F.sum("stopped").over(forward_window), F.lit(0))
        )
        .withColumn("conversion_rate_pct", pct("users_reached", previous_step_users))
        .select(
            "funnel_name",
            "step_num",
            "event_type",
            "users_reached",
            "conversion_rate_pct",
        )
    )


def _batch_funnels(definitions: DataFrame) -> Iterator[Funnels]:
    rows = (
        definitions.coalesce(1)
        .sortWithinPartitions("funnel_name", "step_num")
        .toLocalIterator()
    )
    funnels = (
        (name, [step.event_type for step in steps])
        for name, steps in groupby(rows, key=lambda row: row.funnel_name)
    )
    while batch := dict(islice(funnels, FUNNELS_PER_PASS)):
        yield batch


def _strict_depths(events: DataFrame, funnels: Funnels) -> DataFrame:
    columns = _column_per_type(funnels)
    users = aggregate_per_user(
        events.filter(is_event_type(*columns)),
        [
            first_event_time(column, is_event_type(event_type))
            for event_type, column in columns.items()
        ],
    )

    def compute_depth(types: list[str]) -> Column:
        times = [F.col(columns[event_type]) for event_type in types]
        drop_offs = [times[0].isNull()]
        drop_offs += [
            later.isNull() | (later <= earlier) for earlier, later in pairwise(times)
        ]
        return first_match(
            ((condition, depth) for depth, condition in enumerate(drop_offs)),
            len(types),
        )

    return _unpivot_depths(
        users, {name: compute_depth(types) for name, types in funnels.items()}
    )


def _windowed_depths(
    events: DataFrame, window_seconds: int, funnels: Funnels
) -> DataFrame:
    """Match event sequences step by step, tracking the latest start time that reaches each event.

    The latest start leaves the most time for the remaining steps, avoiding pairwise comparisons.
    For funnel n, ``start_<n>`` holds that start time and ``depth_<n>`` the longest match length.
    """
    columns = _column_per_type(funnels)
    event_time = F.col("second")
    preceding_window = (
        Window.partitionBy("user_id", "period")
        .orderBy(event_time)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    indexed_funnels = list(enumerate(funnels.values()))
    timeline = _overlapping_periods(events, columns, window_seconds).withColumns(
        {f"depth_{index}": F.lit(0) for index, _ in indexed_funnels}
    )
    for step_index in range(max(map(len, funnels.values()))):
        candidate_starts = {}
        matched_starts = {}
        depths = {}
        for index, types in indexed_funnels:
            if step_index < len(types):
                start_col = f"start_{index}"
                depth_col = f"depth_{index}"
                is_match = F.col(columns[types[step_index]]) & (
                    event_time - F.col(start_col) <= window_seconds
                )
                candidate_starts[start_col] = (
                    F.max(start_col).over(preceding_window)
                    if step_index
                    else event_time
                )
                matched_starts[start_col] = F.when(is_match, F.col(start_col))
                depths[depth_col] = F.when(is_match, step_index + 1).otherwise(
                    F.col(depth_col)
                )
        timeline = timeline.withColumns(candidate_starts).withColumns(
            {**matched_starts, **depths}
        )
    max_depths = [
        F.max(f"depth_{index}").alias(f"depth_{index}") for index, _ in indexed_funnels
    ]
    users = timeline.groupBy("user_id").agg(*max_depths)
    return _unpivot_depths(
        users, {name: F.col(f"depth_{index}") for index, name in enumerate(funnels)}
    )


def _overlapping_periods(
    events: DataFrame, columns: Mapping[str, str], window_seconds: int
) -> DataFrame:
    """Return one row per user, period and second, with a flag per event type.

    Each period spans two conversion windows plus a one-window lookback, so it fully contains every
    sequence ending in it. At most one row per second bounds its size, even for very active users.
    """
    event_time = F.col("second")
    period_seconds = 2 * window_seconds
    periods = F.sequence(
        F.floor(event_time / period_seconds),
        F.floor((event_time + window_seconds) / period_seconds),
    )
    return (
        filter_timestamped_events(events.filter(is_event_type(*columns)))
        .groupBy("user_id", F.unix_seconds("created_at").alias("second"))
        .agg(
            *(
                F.bool_or(is_event_type(event_type)).alias(column)
                for event_type, column in columns.items()
            )
        )
        .withColumn("period", F.explode(periods))
    )


def _column_per_type(funnels: Funnels) -> dict[str, str]:
    """Map event types to numbered column names, since a stored event type can be any string."""
    types = sorted({event_type for steps in funnels.values() for event_type in steps})
    return {event_type: f"type_{index}" for index, event_type in enumerate(types)}


def _unpivot_depths(users: DataFrame, depths: Mapping[str, Column]) -> DataFrame:
    depth_structs = (
        F.struct(F.lit(name).alias("funnel_name"), depth.alias("depth"))
        for name, depth in depths.items()
    )
    return users.select(F.inline(F.array(*depth_structs)))
