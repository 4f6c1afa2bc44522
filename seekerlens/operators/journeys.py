"""User journey analysis: sessionization, event transitions and exit paths.

A single bot account can produce a third of all events, so to avoid skew no window spans all of a
user's events. Events are reduced to distinct seconds, ordered per day, then merged across days.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seekerlens import vocabulary as v
from seekerlens.functions.labels import is_set, is_event_type
from seekerlens.functions.rounding import pct_within
from seekerlens.operators.staging import filter_timestamped_events
from seekerlens.plans.joins import SALT, salted_join
from seekerlens.plans.ordering import SUM, with_running_aggregate
from seekerlens.plans.rollup import (
    any_event,
    event_count,
    measure_aggregates,
    merge_aggregates,
)

# Columns holding a journey's final event types, most recent first.
_EXIT_COLUMNS = ("last_type", "second_last_type", "third_last_type")


def journey_entries(events: DataFrame) -> DataFrame:
    """Deduplicate events by user, timestamp and type. Journeys are ordered by time, then type."""
    return (
        filter_timestamped_events(events)
        .select("user_id", "event_date", "created_at", "event_type")
        .distinct()
    )


def user_sessions(events: DataFrame) -> DataFrame:
    """Return one row per logged session, numbered per user, with its time range and event counts.

    Each event is assigned to the latest session started at or before it. Recruiter events and
    events before a user's first session are excluded.
    """
    session_start = any_event("opens", is_event_type(v.SESSION_START))
    count_measures = [
        event_count("event_count"),
        event_count("job_searches", is_event_type(v.JOB_SEARCH)),
        event_count("job_views", is_event_type(v.JOB_VIEW)),
        event_count("job_applies", is_event_type(v.JOB_APPLY)),
    ]
    day_window = (
        Window.partitionBy("user_id", "event_date")
        .orderBy("created_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Pre-aggregate to one row per session and day.
    partial_sessions = (
        filter_timestamped_events(events.filter(~is_event_type(*v.RECRUITER_EVENTS)))
        .groupBy("user_id", "event_date", "created_at")
        .agg(*measure_aggregates([session_start, *count_measures]))
        .withColumn("part", F.sum("opens").over(day_window))
        .groupBy("user_id", "event_date", "part")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            *merge_aggregates([session_start, *count_measures]),
        )
    )
    numbered = with_running_aggregate(
        partial_sessions,
        "session_no",
        SUM,
        F.col("opens"),
        keys=["user_id"],
        slice_by="event_date",
        order=["started_at"],
    )
    return (
        numbered.filter(F.col("session_no") > 0)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *merge_aggregates(count_measures),
        )
    )


def count_user_transitions(
    events: DataFrame, ending_at: str | None = None
) -> DataFrame:
    """Count each user's direct transitions (`moves`) from `from_type` to `to_type`.

    A journey's last event has a null `to_type`. If `ending_at` is given, each journey is truncated
    after its first event of that type.
    """
    day_window = Window.partitionBy("user_id", "event_date").orderBy(
        "created_at", "from_type"
    )
    daily_transitions = (
        journey_entries(events)
        .withColumnRenamed("event_type", "from_type")
        .transform(_truncate_after_first, ending_at, day_window)
        .withColumns(
            {
                "to_type": F.lead("from_type").over(day_window),
                "opening_type": F.first("from_type").over(day_window),
            }
        )
        .groupBy("user_id", "event_date", "opening_type", "from_type", "to_type")
        .agg(F.count("*").alias("moves"))
    )
    # Each day now has one row per distinct transition. Its final transition sorts last and links
    # to the first event of the next active day.
    user_window = Window.partitionBy("user_id").orderBy(
        "event_date", F.col("to_type").isNull()
    )
    return (
        daily_transitions.transform(_truncate_after_first, ending_at, user_window)
        .withColumn(
            "to_type", F.coalesce("to_type", F.lead("opening_type").over(user_window))
        )
        .groupBy("user_id", "from_type", "to_type")
        .agg(F.sum("moves").alias("moves"))
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and users per pair of consecutive event types, as flow diagram edges."""
    return (
        count_user_transitions(events)
        .filter(F.col("to_type").isNotNull())
        .groupBy("from_type", "to_type")
        .agg(F.sum("moves").alias("moves"), F.count("*").alias("users"))
        .withColumn("share_pct", pct_within("moves", "from_type"))
    )


def churn_exit_paths(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count churned users by ghosting status and the last three event types in their journey.

    The salted join with churned users is the only shuffle of all events. Each (user, salt) bucket
    is reduced to its last three entries there, before a user's buckets are merged.
    """
    churned = users.filter(is_set("is_churned")).select(
        "user_id", "is_ghosted", "total_events"
    )
    entries = filter_timestamped_events(events).select(
        "user_id", "created_at", "event_type"
    )
    last_types = (
        F.max(F.when(F.col("place") == rank, F.col("event_type"))).alias(name)
        for rank, name in enumerate(_EXIT_COLUMNS, start=1)
    )
    return (
        salted_join(entries, churned, "user_id", "total_events", keep_salt=True)
        .transform(_last_entries, "user_id", SALT)
        .select(*entries.columns, "is_ghosted")
        .distinct()
        .transform(_last_entries, "user_id")
        .groupBy("user_id", "is_ghosted")
        .agg(*last_types)
        .groupBy("is_ghosted", *reversed(_EXIT_COLUMNS))
        .agg(F.count("*").alias("users"))
        .withColumn("pct", pct_within("users", "is_ghosted"))
    )


def _last_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Keep the latest three entries per key by dense rank (`place`); duplicates share a rank."""
    recency_window = Window.partitionBy(*keys).orderBy(
        F.desc("created_at"), F.desc("event_type")
    )
    ranked = entries.withColumn("place", F.dense_rank().over(recency_window))
    return ranked.filter(F.col("place") <= len(_EXIT_COLUMNS))


def _truncate_after_first(
    moves: DataFrame, from_type: str | None, order: WindowSpec
) -> DataFrame:
    """Drop rows after each window partition's first transition from `from_type`, if given."""
    if from_type is None:
        return moves
    preceding_window = order.rowsBetween(Window.unboundedPreceding, -1)
    has_ended = F.count_if(F.col("from_type") == from_type).over(preceding_window) > 0
    return moves.withColumn("ended", has_ended).filter(~F.col("ended")).drop("ended")
