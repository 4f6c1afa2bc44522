"""Associations between first-week behaviour and week-4 retention.

Only users whose week 4 is complete are included.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens import vocabulary as v
from seekerlens.functions.labels import bucketize, is_event_type
from seekerlens.functions.rounding import pct
from seekerlens.operators.retention import (
    RETENTION_WEEK,
    daily_measures,
    is_week_complete,
)
from seekerlens.operators.staging import filter_timestamped_events
from seekerlens.plans.rollup import Measure, event_count

# Inclusive lower bound of each label, as the fraction of jobs seen that were irrelevant.
EXPOSURE_THRESHOLDS = {"high": 0.5, "medium": 0.2}


def activation_threshold_scan(
    events: DataFrame,
    event_types: Sequence[str] = (v.JOB_SEARCH, v.JOB_VIEW, v.JOB_APPLY),
    max_count: int = 5,
) -> DataFrame:
    """Compare retention of users with and without at least n first-week events of each type.

    Returns one row per event type and threshold n up to `max_count`, even if there are no users.
    """
    measures = [
        event_count(f"count_{i}", is_event_type(name))
        for i, name in enumerate(event_types)
    ]
    types = F.lit(list(event_types))
    # Counts above the highest threshold are equivalent, so cap them to reduce the number of groups.
    capped_counts = F.array(
        *(F.least(measure.name, F.lit(max_count)) for measure in measures)
    )
    user_counts = _count_users_by_features(
        events, measures, {"levels": capped_counts}
    ).select(
        F.explode(F.map_from_arrays(types, "levels")).alias("event_type", "level"),
        "retained",
        "users",
    )
    zero_rows = events.sparkSession.range(1).select(
        F.explode(types), F.lit(0), F.lit(False), F.lit(0)
    )
    meets_min = F.col("level") >= F.col("min_count")
    retained = F.col("retained")
    return (
        user_counts.union(zero_rows)
        .withColumn("min_count", F.explode(F.sequence(F.lit(1), F.lit(max_count))))
        .groupBy("event_type", "min_count")
        .agg(
            _count_users_where(meets_min).alias("users_meeting"),
            _count_users_where(~meets_min).alias("users_below"),
            pct(
                _count_users_where(meets_min & retained), _count_users_where(meets_min)
            ).alias("retention_meeting_pct"),
            pct(
                _count_users_where(~meets_min & retained),
                _count_users_where(~meets_min),
            ).alias("retention_below_pct"),
        )
    )


def irrelevant_exposure_impact(events: DataFrame) -> DataFrame:
    """Compute first-week apply rate and week-4 retention by first-week irrelevant job exposure.

    `exposure` is high, medium or low. Users who saw no jobs in their first week are excluded.
    """
    measures = [
        event_count("irrelevant", is_event_type(v.IRRELEVANT_JOB_SHOWN)),
        event_count("seen", is_event_type(v.IRRELEVANT_JOB_SHOWN, v.JOB_VIEW)),
        event_count("applications", is_event_type(v.JOB_APPLY)),
    ]
    features = {
        "exposure": bucketize(
            F.try_divide("irrelevant", "seen"), EXPOSURE_THRESHOLDS, "low"
        ),
        "applied": F.col("applications") > 0,
    }
    total_users = F.sum("users")
    return (
        _count_users_by_features(events, measures, features)
        .filter(F.col("exposure").isNotNull())
        .groupBy("exposure")
        .agg(
            total_users.alias("users"),
            pct(_count_users_where(F.col("applied")), total_users).alias(
                "first_week_apply_pct"
            ),
            pct(_count_users_where(F.col("retained")), total_users).alias(
                "week4_retention_pct"
            ),
        )
    )


def _count_users_by_features(
    events: DataFrame, measures: Sequence[Measure], features: Mapping[str, Column]
) -> DataFrame:
    """Count `users` by cohort date, `retained` and features derived from first-week measures.

    There are only a few groups per calendar day, so a single-partition window is cheap enough
    for finding the latest event date.
    """
    week = F.col("week_number")
    first_week_totals = (
        F.sum(F.when(week == 0, F.col(name))).alias(name) for name, _, _ in measures
    )
    return (
        daily_measures(filter_timestamped_events(events), measures)
        .groupBy("user_id", "cohort_date")
        .agg(
            *first_week_totals,
            F.bool_or(week == RETENTION_WEEK).alias("retained"),
            F.max("active_date").alias("last_day"),
        )
        .withColumns(dict(features))
        .groupBy("cohort_date", "retained", *features)
        .agg(F.count("*").alias("users"), F.max("last_day").alias("last_day"))
        .withColumn("today", F.max("last_day").over(Window.partitionBy()))
        .filter(is_week_complete(RETENTION_WEEK, "cohort_date", "today"))
    )


def _count_users_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("users")).otherwise(0))
