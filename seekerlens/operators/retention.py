"""Weekly retention by cohort and behaviour group.

A user's cohort is the calendar week of their first event of any type. Week numbers count 7-day
periods from each user's first active date. Weeks in which a group has no active users are omitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.functions.labels import ColumnOrName, bucketize
from seekerlens.functions.rounding import difference, mean_of_rounded, pct
from seekerlens.functions.times import month_label, utc_date, week_label, weeks_between
from seekerlens.operators.staging import filter_timestamped_events
from seekerlens.operators.users import activity_measures, behavior_group
from seekerlens.plans.rollup import Measure, measure_aggregates, merge_aggregates

MAX_WEEK = 11

# A user counts as retained if they are active in this week (days 28 to 34).
RETENTION_WEEK = 4

# Minimum week-4 retention for each health label, then the labels for lower and missing rates.
HEALTH_THRESHOLDS = {"Strong": 40, "Moderate": 20, "Weak": 10}
LOWEST_HEALTH = "Critical"
UNKNOWN_HEALTH = "Insufficient Data"

# Weeks reported in the retention health table.
HEALTH_WEEKS = (1, 2, 4, 8)


def is_week_complete(
    week: Column | int, start_date: ColumnOrName, as_of: ColumnOrName
) -> Column:
    """Check whether `week`, counted from `start_date`, ends on or before `as_of`."""
    return F.datediff(as_of, start_date) >= 7 * week + 6


def user_cohorts(activity: DataFrame) -> DataFrame:
    """Derive each user's cohort date, week and month from `first_seen_at`; null if it is null."""
    return activity.select(
        "user_id", utc_date("first_seen_at").alias("cohort_date")
    ).withColumns(
        {
            "cohort_week": week_label("cohort_date"),
            "cohort_month": month_label("cohort_date"),
        }
    )


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct pairs of `user_id` and `active_date`."""
    return (
        filter_timestamped_events(events)
        .select("user_id", F.col("event_date").alias("active_date"))
        .distinct()
    )


def with_cohort(days: DataFrame) -> DataFrame:
    """Add each user's `cohort_date` and `cohort_week`, and each row's `week_number`.

    The window runs over daily rows rather than events, so the date range bounds partition size.
    """
    first_active_date = F.min("active_date").over(Window.partitionBy("user_id"))
    return days.withColumn("cohort_date", first_active_date).withColumns(
        {
            "cohort_week": week_label("cohort_date"),
            "week_number": weeks_between("cohort_date", "active_date"),
        }
    )


def daily_measures(
    events: DataFrame, measures: Sequence[Measure], dimensions: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `measures` by user, day and `dimensions`, and add the `with_cohort` columns.

    Events without a timestamp are grouped under a null date and week number.
    """
    active_date = F.col("event_date").alias("active_date")
    return with_cohort(
        events.groupBy("user_id", active_date, *dimensions).agg(
            *measure_aggregates(measures)
        )
    )


def cohort_activity(events: DataFrame) -> DataFrame:
    """Return one row per user and active day, with the cohort and week number."""
    return with_cohort(active_days(events)).select(
        "user_id", "cohort_week", "cohort_date", "active_date", "week_number"
    )


def count_weekly_cohort_users(
    activity: DataFrame, max_week: int = MAX_WEEK
) -> DataFrame:
    """Count distinct `active_users` per cohort and week, up to `max_week`."""
    return _count_users(_active_weeks(activity, max_week), "cohort_week")


def with_retention_rate(
    weekly_counts: DataFrame, group_col: str, size: str
) -> DataFrame:
    """Add the group size and retention rate to `active_users` counts per group and week.

    Each user is counted once in either week 0 or a null week, so those rows sum to the group size.
    """
    initial_users = F.when(
        F.coalesce("week_number", F.lit(0)) == 0, F.col("active_users")
    )
    return (
        weekly_counts.withColumn(
            size, F.sum(initial_users).over(Window.partitionBy(group_col))
        )
        .filter(F.col("week_number").isNotNull())
        .withColumn("retention_rate_pct", pct("active_users", size))
    )


def cohort_retention(activity: DataFrame, max_week: int = MAX_WEEK) -> DataFrame:
    """Compute weekly retention rates per cohort from the output of `cohort_activity`."""
    return with_retention_rate(
        count_weekly_cohort_users(activity, max_week), "cohort_week", "cohort_size"
    )


def behavioral_retention(
    activity: DataFrame, groups: DataFrame, max_week: int = MAX_WEEK
) -> DataFrame:
    """Compute weekly retention rates per behaviour group.

    The denominator is the whole group, including recent users and those without a valid timestamp.
    """
    user_weeks = groups.join(_active_weeks(activity, max_week), "user_id", "left")
    weekly_counts = _count_users(user_weeks, "behavior_group")
    return with_retention_rate(weekly_counts, "behavior_group", "group_size")


def behavioral_retention_of_events(
    events: DataFrame, max_week: int = MAX_WEEK
) -> DataFrame:
    """Compute `behavioral_retention` in one scan, deriving groups and weeks from a daily rollup."""
    week = F.when(F.col("week_number") <= max_week, F.col("week_number"))
    user_weeks = (
        daily_measures(events, activity_measures())
        .groupBy("user_id")
        .agg(*merge_aggregates(activity_measures()), F.collect_set(week).alias("weeks"))
        .select(behavior_group(), F.explode_outer("weeks").alias("week_number"))
    )
    weekly_counts = _count_users(user_weeks, "behavior_group")
    return with_retention_rate(weekly_counts, "behavior_group", "group_size")


def retention_health(retention: DataFrame) -> DataFrame:
    """Return each cohort's `HEALTH_WEEKS` rates, week-4 health label and decay from week 1 to 4."""
    rates = (
        F.max(_retention_rate_at_week(week)).alias(f"week{week}_retention")
        for week in HEALTH_WEEKS
    )
    label = bucketize("week4_retention", HEALTH_THRESHOLDS, LOWEST_HEALTH)
    return (
        retention.groupBy("cohort_week", "cohort_size")
        .agg(*rates)
        .withColumns(
            {
                "retention_health": F.coalesce(label, F.lit(UNKNOWN_HEALTH)),
                "week1_to_week4_decay": difference(
                    "week1_retention", "week4_retention", 1
                ),
            }
        )
    )


def retention_matrix(retention: DataFrame, max_week: int = MAX_WEEK) -> DataFrame:
    """Pivot cohort retention into columns ``week_0``, ``week_1``, ... Missing rates become 0."""
    weeks = range(max_week + 1)
    return (
        retention.groupBy("cohort_week")
        .agg(
            *(
                F.max(_retention_rate_at_week(week)).alias(f"week_{week}")
                for week in weeks
            )
        )
        .fillna(0.0)
    )


def retention_top_cohorts(retention: DataFrame, count: int = 4) -> DataFrame:
    """Return full curves for the cohorts with the most weeks after week 0; ties go to the older."""
    later_week_count = F.count_if(F.col("week_number") > 0).over(
        Window.partitionBy("cohort_week")
    )
    rank_window = Window.orderBy(F.desc("later_weeks"), "cohort_week")
    return (
        retention.withColumn("later_weeks", later_week_count)
        .filter(F.col("later_weeks") > 0)
        .withColumn("place", F.dense_rank().over(rank_window))
        .filter(F.col("place") <= count)
        .select(*retention.columns)
    )


def retention_summary(retention: DataFrame) -> DataFrame:
    """Return one row with the row count, last week and unweighted mean rates for weeks 1 and 4."""
    return retention.agg(
        F.count("*").alias("total_rows"),
        F.max("week_number").alias("max_week"),
        mean_of_rounded(_retention_rate_at_week(1), 1).alias("week1_avg"),
        mean_of_rounded(_retention_rate_at_week(4), 1).alias("week4_avg"),
    )


def _active_weeks(activity: DataFrame, max_week: int) -> DataFrame:
    activity_in_range = activity.filter(F.col("week_number") <= max_week)
    return activity_in_range.select("user_id", "cohort_week", "week_number").distinct()


def _count_users(user_weeks: DataFrame, group_col: str) -> DataFrame:
    return user_weeks.groupBy(group_col, "week_number").agg(
        F.count("*").alias("active_users")
    )


def _retention_rate_at_week(week: int) -> Column:
    return F.when(F.col("week_number") == week, F.col("retention_rate_pct"))
