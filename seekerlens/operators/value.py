"""User lifetime value (LTV) and acquisition cost (CAC). Amounts are summed in integer cents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens import vocabulary as v
from seekerlens.functions.labels import (
    ColumnOrName,
    bucketize,
    flag,
    is_set,
    is_event_type,
)
from seekerlens.functions.rounding import (
    mean_of_rounded,
    pct_within,
    ratio,
    to_scaled_int,
)
from seekerlens.operators.retention import MAX_WEEK, daily_measures
from seekerlens.plans.ordering import with_row_number
from seekerlens.plans.rollup import any_event, event_count
from seekerlens.rules import DEFAULT_RULES, Rules

VALUE = "estimated_ltv_usd"
COST = "estimated_cac_usd"

# Minimum LTV:CAC ratio for each label; anything lower is "poor".
RATIO_THRESHOLDS = {"good": 3, "fair": 1.5}

# Maximum box plot whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_MULTIPLIER = 1.5


def with_value(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each user's estimated lifetime value and acquisition cost."""
    return users.withColumns(
        {
            VALUE: rules.prices.value("got_invite", "job_applies", "is_activated"),
            COST: rules.prices.cost("source"),
        }
    )


def user_ltv(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each user's LTV and CAC, along with their input and grouping columns."""
    return with_value(users, rules).select(
        "user_id",
        "engagement_segment",
        "source",
        "is_activated",
        "is_ghosted",
        "is_churned",
        "got_invite",
        "job_applies",
        VALUE,
        COST,
    )


def ltv_to_cac_ratio() -> Column:
    """Return an aggregate expression for total LTV / total CAC, rounded to two decimals."""
    return ratio(_sum_cents(VALUE), _sum_cents(COST), 2).alias("ltv_cac_ratio")


def ltv_cac_summary(
    ltv: DataFrame, by: Sequence[str] = ("engagement_segment", "source")
) -> DataFrame:
    """Summarize LTV and CAC per group, with a ratio band and a `position` by descending ratio."""
    summary = ltv.groupBy(*by).agg(
        F.count("*").alias("users"),
        mean_of_rounded(VALUE, 2).alias("avg_ltv"),
        mean_of_rounded(COST, 2).alias("avg_cac"),
        ltv_to_cac_ratio(),
        _sum_dollars(VALUE).alias("total_ltv"),
    )
    banded = summary.withColumn(
        "ratio_band", bucketize("ltv_cac_ratio", RATIO_THRESHOLDS, "poor")
    )
    ranked = with_row_number(banded, "position", order=[F.desc("ltv_cac_ratio"), *by])
    return ranked.withColumn("position", F.col("position").cast("int"))


def ltv_at_risk(ltv: DataFrame) -> DataFrame:
    """Return one row with total and mean LTV, plus ghosted and churned totals (which overlap)."""
    return ltv.agg(
        _sum_dollars(VALUE).alias("total_ltv"),
        mean_of_rounded(VALUE, 2).alias("avg_ltv"),
        _sum_dollars(F.when(is_set("is_ghosted"), F.col(VALUE))).alias("ghosted_ltv"),
        _sum_dollars(F.when(is_set("is_churned"), F.col(VALUE))).alias("churned_ltv"),
    )


def ltv_distribution(
    ltv: DataFrame, by: Sequence[str] = ("engagement_segment",)
) -> DataFrame:
    """Compute exact box plot statistics of LTV per group.

    Users are pre-aggregated into a count per distinct LTV. LTV varies with the application count,
    so n events produce only about sqrt(n) distinct values.
    """
    value = F.col(VALUE)
    user_count = F.col("users")
    q1 = F.col("q1")
    q3 = F.col("q3")
    quartiles = F.percentile(value, [0.25, 0.5, 0.75], user_count).over(
        Window.partitionBy(*by)
    )
    quartile_names = ("q1", "median_ltv", "q3")
    value_counts = (
        ltv.groupBy(*by, VALUE)
        .agg(F.count("*").alias("users"))
        .withColumn("quartiles", quartiles)
        .withColumns(
            {
                name: F.col("quartiles")[index]
                for index, name in enumerate(quartile_names)
            }
        )
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return value_counts.groupBy(*by).agg(
        F.sum(user_count).alias("users"),
        F.min(value).alias("min_ltv"),
        *(F.max(name).alias(name) for name in quartile_names),
        F.max(value).alias("max_ltv"),
        (_sum_dollars(value * user_count) / F.sum(user_count)).alias("mean_ltv"),
        F.min(F.when(is_inlier, value)).alias("whisker_lo"),
        F.max(F.when(is_inlier, value)).alias("whisker_hi"),
        F.sum(F.when(is_inlier, 0).otherwise(user_count)).alias("outliers"),
    )


def automated_account_impact(
    users: DataFrame, min_share: float = 0.005, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare accounts with at least `min_share` of all events to all other users.

    LTV grows with every application, so a few bots can account for much of the reported total.
    """
    total_event_count = users.agg(F.sum("total_events")).scalar()
    return (
        with_value(users, rules)
        .withColumn(
            "is_automated", F.col("total_events") / total_event_count >= min_share
        )
        .groupBy("is_automated")
        .agg(
            F.count("*").alias("users"),
            F.sum("total_events").alias("events"),
            ratio(F.sum("job_applies"), F.count("*"), 1).alias("avg_applies"),
            mean_of_rounded(VALUE, 2).alias("avg_ltv"),
            _sum_dollars(VALUE).alias("total_ltv"),
        )
        .withColumn("ltv_share_pct", pct_within("total_ltv"))
    )


def cohort_ltv_payback(
    events: DataFrame, rules: Rules = DEFAULT_RULES, max_week: int = MAX_WEEK
) -> DataFrame:
    """Compare each cohort's cumulative LTV to its total CAC for every week up to `max_week`."""
    weeks = range(max_week + 1)
    increments = _daily_ltv_increments(events, rules).filter(
        F.col("week_number") <= max_week
    )
    is_first = F.col("is_first")
    cumulative_ltv = (
        _sum_dollars(F.when(F.col("week_number") <= w, F.col("gain"))) for w in weeks
    )
    cohorts = increments.groupBy("cohort_week").agg(
        F.count_if(is_first).alias("cohort_size"),
        _sum_dollars(F.when(is_first, F.col(COST))).alias("total_cac"),
        F.array(*cumulative_ltv).alias("curve"),
    )
    weekly_ltv = cohorts.select(
        "*", F.posexplode("curve").alias("week_number", "cumulative_ltv")
    )
    paid_back = (F.col("cumulative_ltv") >= F.col("total_cac")).alias("paid_back")
    return weekly_ltv.select(
        "cohort_week",
        "week_number",
        "cohort_size",
        "cumulative_ltv",
        "total_cac",
        paid_back,
    )


def _daily_ltv_increments(events: DataFrame, rules: Rules) -> DataFrame:
    """Compute each user's LTV increment per active day, with their CAC and a first-row flag.

    Events with a null date sort last, so they can still determine the user's source but do not
    affect any dated increment.
    """
    measures = [
        any_event("invited", is_event_type(v.INTERVIEW_INVITE)),
        any_event("profiled", is_event_type(v.PROFILE_COMPLETE)),
        event_count("applications", is_event_type(v.JOB_APPLY)),
    ]
    user_window = Window.partitionBy("user_id").orderBy(
        F.asc_nulls_last("active_date"), "source"
    )
    running_frame = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    apply_count = F.sum("applications").over(running_frame)
    activated = F.max("profiled").over(running_frame) * flag(apply_count > 0)
    running_ltv = daily_measures(events, measures, ["source"]).withColumns(
        {
            VALUE: rules.prices.value(
                F.max("invited").over(running_frame), apply_count, activated
            ),
            "user_source": F.min("source").over(Window.partitionBy("user_id")),
        }
    )
    return running_ltv.withColumns(
        {
            "gain": F.col(VALUE) - F.lag(VALUE, default=0.0).over(user_window),
            "is_first": F.row_number().over(user_window) == 1,
            COST: rules.prices.cost("user_source"),
        }
    )


def _sum_cents(amount: ColumnOrName) -> Column:
    return F.sum(to_scaled_int(amount, 2))


def _sum_dollars(amount: ColumnOrName) -> Column:
    return F.coalesce(_sum_cents(amount), F.lit(0)) / 100
