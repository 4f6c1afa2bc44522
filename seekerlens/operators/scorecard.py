"""Scorecard comparing KPIs across acquisition sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.rounding import pct
from seekerlens.functions.times import utc_date
from seekerlens.operators.funnel import (
    step_time_measures,
    strict_columns,
    with_progress,
)
from seekerlens.operators.kpis import kpi_rates, kpi_totals
from seekerlens.operators.retention import (
    RETENTION_WEEK,
    daily_measures,
    is_week_complete,
)
from seekerlens.operators.users import (
    activity_measures,
    latest_activity,
    summarize_activity,
)
from seekerlens.operators.value import ltv_to_cac_ratio, with_value
from seekerlens.plans.lineage import materialize
from seekerlens.plans.rollup import merge_aggregates, min_measures
from seekerlens.rules import DEFAULT_RULES, Rules


def source_scorecard(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute funnel completion, activation, ghosting, churn, retention and LTV/CAC per source.

    Funnel, summary and retention measures share one aggregation to avoid joining user tables.
    """
    measures = [*activity_measures(), *step_time_measures()]
    retained = F.bool_or(F.col("week_number") == RETENTION_WEEK).alias("retained")
    activity = materialize(
        daily_measures(events, measures, ["source"])
        .groupBy("user_id", "cohort_date")
        .agg(*merge_aggregates([*min_measures(["source"]), *measures]), retained)
    )
    users = (
        summarize_activity(activity, rules)
        .transform(with_progress)
        .transform(with_value, rules)
        .withColumn("today", utc_date(latest_activity(activity)))
    )
    first_step_col, *_, last_step_col = strict_columns()
    is_eligible = is_week_complete(RETENTION_WEEK, "cohort_date", "today")
    retention_rate = pct(
        F.count_if(is_eligible & F.col("retained")), F.count_if(is_eligible)
    )
    source_metrics = users.groupBy("source").agg(
        *kpi_totals(rules),
        pct(F.sum(last_step_col), F.sum(first_step_col)).alias("funnel_completion_pct"),
        retention_rate.alias("week4_retention_pct"),
        ltv_to_cac_ratio(),
    )
    return source_metrics.withColumns(kpi_rates()).select(
        "source",
        F.col("total_users").alias("users"),
        "funnel_completion_pct",
        "activation_rate_pct",
        "ghosting_rate_pct",
        "churn_rate_pct",
        "week4_retention_pct",
        "ltv_cac_ratio",
    )
