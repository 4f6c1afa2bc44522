"""The north-star metric: users who both searched and applied within one week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.functions.labels import flag, is_event_type
from seekerlens.functions.rounding import pct, ratio
from seekerlens.plans.rollup import any_event, measure_aggregates
from seekerlens.vocabulary import JOB_APPLY, JOB_SEARCH


def user_weeks(
    events: DataFrame, search: str = JOB_SEARCH, apply: str = JOB_APPLY
) -> DataFrame:
    """Return one row per week and user who searched or applied, with a flag for each action."""
    flags = [
        any_event("searched", is_event_type(search)),
        any_event("applied", is_event_type(apply)),
    ]
    return (
        events.filter(is_event_type(search, apply))
        .groupBy("event_week", "user_id")
        .agg(*measure_aggregates(flags))
    )


def weekly_contributions() -> dict[str, Column]:
    """Return expressions for each `user_weeks` row's contribution to the weekly counts.

    Events without timestamps may be from different weeks, so they never count as doing both.
    """
    has_week = flag(F.col("event_week").isNotNull())
    return {
        "weekly_active_applicants": F.col("searched") * F.col("applied") * has_week,
        "searchers": F.col("searched"),
        "applicants": F.col("applied"),
        "total_weekly_users": F.lit(1),
    }


def weekly_active_applicants(
    events: DataFrame, search: str = JOB_SEARCH, apply: str = JOB_APPLY
) -> DataFrame:
    """Count the distinct users per week who searched, applied, did both and did either."""
    return weekly_totals(user_weeks(events, search, apply))


def weekly_totals(weekly_activity: DataFrame) -> DataFrame:
    """Aggregate the output of `user_weeks` into weekly counts."""
    counts = (
        F.sum(value).alias(name) for name, value in weekly_contributions().items()
    )
    return weekly_activity.groupBy("event_week").agg(*counts)


def north_star_trend(weekly_counts: DataFrame, rolling_weeks: int = 4) -> DataFrame:
    """Add week-over-week growth and a rolling average. Row-based windows skip missing weeks."""
    count = F.col("weekly_active_applicants")
    week_window = Window.orderBy("event_week")
    rolling_window = week_window.rowsBetween(1 - rolling_weeks, Window.currentRow)
    previous_count = F.lag(count).over(week_window)
    rolling_avg = ratio(
        F.sum(count).over(rolling_window), F.count(count).over(rolling_window), 1
    )
    return weekly_counts.withColumns(
        {
            "prev_week_count": previous_count,
            "wow_growth_pct": pct(count - previous_count, previous_count),
            f"rolling_{rolling_weeks}w_avg": rolling_avg,
        }
    )


def north_star_headline(trend: DataFrame) -> DataFrame:
    """Return one row with the latest week, its count and growth, and the peak and floored mean."""
    count_col = "weekly_active_applicants"
    latest = F.max(F.struct("event_week", count_col, "wow_growth_pct"))
    return trend.agg(
        latest["event_week"].alias("latest_week"),
        latest[count_col].alias("latest_count"),
        latest["wow_growth_pct"].alias("latest_wow_pct"),
        F.max(count_col).alias("peak_count"),
        F.floor(F.avg(count_col)).alias("avg_count"),
    )
