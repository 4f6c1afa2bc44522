"""Retention decay and survival curves, measured only over each user's observed period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.functions.labels import is_set
from seekerlens.functions.rounding import pct
from seekerlens.functions.times import DAY, seconds_between
from seekerlens.operators.retention import MAX_WEEK, is_week_complete
from seekerlens.operators.users import behavior_group, latest_activity


def cohort_decay(activity: DataFrame, max_week: int = MAX_WEEK) -> DataFrame:
    """Return each cohort's weekly drop in active users, for weeks all its members have completed.

    `activity` is the output of `cohort_activity`. `is_steepest` flags the largest drop, with ties
    going to the earliest week.
    """
    week = F.col("week_number")
    user_weeks = activity.groupBy("user_id", "cohort_week", "cohort_date", week).agg(
        F.max("active_date").alias("last_day")
    )
    cohorts = (
        user_weeks.groupBy("cohort_week")
        .agg(
            F.array(*(F.count_if(week == k) for k in range(max_week + 1))).alias(
                "curve"
            ),
            F.max("cohort_date").alias("last_joined"),
            F.max("last_day").alias("last_day"),
        )
        .withColumn("today", F.max("last_day").over(Window.partitionBy()))
    )
    curve = F.col("curve")
    drop_window = Window.partitionBy("cohort_week").orderBy(F.desc("users_lost"), week)
    return (
        cohorts.withColumn(
            "week_number", F.explode(F.sequence(F.lit(1), F.lit(max_week)))
        )
        .filter(is_week_complete(week, "last_joined", "today"))
        .select(
            "cohort_week",
            week,
            curve[0].alias("cohort_size"),
            curve[week].alias("active_users"),
            (curve[week - 1] - curve[week]).alias("users_lost"),
        )
        .withColumn("drop_pp", pct("users_lost", "cohort_size"))
        .withColumn("is_steepest", F.row_number().over(drop_window) == 1)
    )


def retention_curve_fit(
    decay: DataFrame, forecast_week: int = 26, min_weeks: int = 3
) -> DataFrame:
    """Fit a power law to each cohort in the `cohort_decay` output using log-log least squares.

    `kept_per_doubling` is the factor by which retention changes each time the cohort age doubles.
    """
    log_age = F.log("week_number")
    log_rate = F.log(100 * F.col("active_users") / F.col("cohort_size"))
    forecast = F.col("fitted_week1_pct") * F.pow(F.lit(forecast_week), "exponent")
    return (
        decay.filter(F.col("active_users") > 0)
        .groupBy("cohort_week")
        .agg(
            F.count("*").cast("int").alias("weeks_used"),
            F.exp(F.regr_intercept(log_rate, log_age)).alias("fitted_week1_pct"),
            F.regr_slope(log_rate, log_age).alias("exponent"),
        )
        .filter(F.col("weeks_used") >= min_weeks)
        .withColumn("kept_per_doubling", F.pow(F.lit(2), "exponent"))
        .withColumn(
            f"forecast_week{forecast_week}_pct", F.least(forecast, F.lit(100.0))
        )
        .drop("exponent")
    )


def churn_survival(users: DataFrame) -> DataFrame:
    """Compute each behaviour group's Kaplan-Meier curve at every tenure with a churn event.

    A churned user's tenure ends at their last event. All other users are right-censored at the end
    of the log: they are at risk up to that tenure but do not count as churned.
    """
    end = F.when(is_set("is_churned"), F.col("last_active_at")).otherwise(
        latest_activity(users)
    )
    tenure = F.floor(seconds_between("first_seen_at", end) / DAY).cast("int")
    asc_window = Window.partitionBy("behavior_group").orderBy("tenure_day")
    desc_window = Window.partitionBy("behavior_group").orderBy(F.desc("tenure_day"))
    return (
        users.filter(F.col("first_seen_at").isNotNull())
        .select(behavior_group(), tenure.alias("tenure_day"), "is_churned")
        .groupBy("behavior_group", "tenure_day")
        .agg(F.count("*").alias("users"), F.sum("is_churned").alias("churned"))
        .withColumn("at_risk", F.sum("users").over(desc_window))
        .filter(F.col("churned") > 0)
        .withColumn(
            "survival",
            F.product(1 - F.col("churned") / F.col("at_risk")).over(asc_window),
        )
        .select("behavior_group", "tenure_day", "at_risk", "churned", "survival")
    )
