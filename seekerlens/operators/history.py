"""Point-in-time history of KPIs and engagement segments."""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from seekerlens.functions.labels import flag
from seekerlens.functions.rounding import pct_within
from seekerlens.functions.times import DAY, add_seconds, week_start_date, utc_date
from seekerlens.operators.kpis import (
    HEALTH_INPUTS,
    health_score,
    kpi_contributions,
    kpi_rates,
)
from seekerlens.operators.staging import filter_timestamped_events
from seekerlens.operators.users import activity_measures, outcome_flags, user_scores
from seekerlens.plans.lineage import materialize
from seekerlens.plans.rollup import event_count, measure_aggregates, aggregate_per_user
from seekerlens.rules import DEFAULT_RULES, ChurnRule, Rules

# Day counts are rounded to one decimal before comparison, which shifts each threshold by 0.05 days.
_ROUNDING_OFFSET_SECONDS = DAY // 20


def weekly_health_history(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute KPIs and the health score as of the end of each Monday-to-Sunday week with events.

    To avoid re-aggregating all users for every week, deltas are emitted only for weeks in which a
    user's contribution changes. A running sum of the deltas gives the weekly totals.
    """
    user_weeks = materialize(
        filter_timestamped_events(events)
        .groupBy("user_id", week_start_date("event_date").alias("week_start"))
        .agg(*measure_aggregates(activity_measures()))
    )
    deltas = _changes(_build_weekly_user_snapshots(user_weeks), rules.churn)
    total_cols = [name for name in deltas.columns if name != "effective_at"]
    # Safe to broadcast: one row per week, so about half a million at most with four-digit years.
    cutoffs = F.broadcast(
        user_weeks.groupBy("week_start").agg(F.max("last_active_at").alias("now"))
    )

    # Each week is reported as of its last event. Later deltas roll over to the next week.
    delay_days = 7 * (1 - flag(F.col("effective_at") <= F.col("now")))
    weekly_deltas = (
        deltas.withColumn("week_start", week_start_date(utc_date("effective_at")))
        .join(cutoffs, "week_start", "left")
        .groupBy(F.date_add("week_start", delay_days).alias("week_start"))
        .agg(
            F.bool_or(delay_days == 0).alias("has_events"),
            *(F.sum(n).alias(n) for n in total_cols),
        )
    )
    running_window = Window.orderBy("week_start")
    return (
        weekly_deltas.withColumns(
            {name: F.sum(name).over(running_window) for name in total_cols}
        )
        .filter("has_events")
        .withColumns(kpi_rates())
        .select("week_start", "total_users", *HEALTH_INPUTS, health_score(rules))
    )


def segment_migration(
    events: DataFrame, days: int = 28, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count users by engagement segment `days` ago and now; new users start in ``none``.

    High is the top segment, so only each user's earliest events up to that threshold are needed.
    Spark applies this per-user limit in each task before the shuffle, and the same scan observes
    the latest event timestamp.
    """
    observation = Observation()
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("created_at"))
    first_events = materialize(
        filter_timestamped_events(events)
        .select("user_id", "created_at")
        .observe(observation, F.unix_seconds(F.max("created_at")).alias("now"))
        .withColumn("place", row_num)
        .filter(F.col("place") <= max(*astuple(rules.engagement), 1))
    )
    is_early = (
        F.unix_seconds("created_at") <= (observation.get["now"] or 0) - days * DAY
    )
    users = aggregate_per_user(
        first_events, [event_count("early", is_early), event_count("events")]
    )
    prev_segment = F.when(F.col("early") == 0, "none").otherwise(
        rules.engagement.segment("early")
    )
    current_segment = rules.engagement.segment("events")
    return (
        users.groupBy(
            prev_segment.alias("segment_before"), current_segment.alias("segment_now")
        )
        .agg(F.count("*").alias("users"))
        .withColumn("pct", pct_within("users", "segment_before"))
    )


def _build_weekly_user_snapshots(user_weeks: DataFrame) -> DataFrame:
    """Compute each user's cumulative activity, outcomes and scores at each active week's end."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    running_aggs = {
        name: agg_fn(name).over(user_window) for name, agg_fn, _ in activity_measures()
    }
    return user_scores(
        user_weeks.withColumns(running_aggs).withColumns(outcome_flags())
    )


def _changes(snapshots: DataFrame, churn: ChurnRule) -> DataFrame:
    """Convert user snapshots into deltas to the KPI totals, each with an `effective_at` timestamp.

    Activity deltas apply immediately. Churn eligibility and churn apply once their time thresholds
    pass, and a churned user's return emits a negative delta that reverses the churn.
    """
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    contributions = {"total_users": F.lit(1), **kpi_contributions()}
    eligible_at = add_seconds(
        "first_seen_at", churn.tenure_days * DAY - _ROUNDING_OFFSET_SECONDS
    )
    idle_at = add_seconds(
        "last_active_at", churn.idle_days * DAY + _ROUNDING_OFFSET_SECONDS
    )
    user_deltas = snapshots.withColumns(contributions).select(
        "last_active_at",
        eligible_at.alias("eligible_at"),
        F.greatest(eligible_at, idle_at).alias("churned_at"),
        F.lead("last_active_at").over(user_window).alias("back_at"),
        *(
            (F.col(n) - F.lag(n, default=0).over(user_window)).alias(n)
            for n in contributions
        ),
    )
    total_cols = [*contributions, "churn_eligible_users", "churned_users"]

    def build_delta(effective_at: Column, **amounts: Column | int) -> Column:
        fields = (
            F.lit(amounts.get(name, 0)).cast("long").alias(name) for name in total_cols
        )
        return F.struct(effective_at.alias("effective_at"), *fields)

    is_new = F.col("total_users") == 1
    will_churn = F.col("back_at").isNull() | (F.col("churned_at") < F.col("back_at"))
    deltas = F.array(
        build_delta(
            F.col("last_active_at"), **{name: F.col(name) for name in contributions}
        ),
        build_delta(F.when(is_new, F.col("eligible_at")), churn_eligible_users=1),
        build_delta(F.when(will_churn, F.col("churned_at")), churned_users=1),
        build_delta(F.when(will_churn, F.col("back_at")), churned_users=-1),
    )
    return user_deltas.select(F.inline(deltas)).filter(
        F.col("effective_at").isNotNull()
    )
