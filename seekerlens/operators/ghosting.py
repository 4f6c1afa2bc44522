"""Churn comparison between ghosted applicants and those who received a response."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import is_set
from seekerlens.functions.rounding import difference, pct, pct_within
from seekerlens.rules import DEFAULT_RULES, Rules

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def tenured_applicants(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return applicants with enough tenure to be eligible for churn."""
    return users.filter(is_set("did_apply") & rules.churn.old_enough())


def ghosting_churn_matrix(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count tenured applicants by ghosting and churn status, omitting empty combinations."""
    return (
        tenured_applicants(users, rules)
        .groupBy("is_ghosted", "is_churned")
        .agg(F.count("*").alias("user_count"))
        .withColumn("pct_within_ghost_group", pct_within("user_count", "is_ghosted"))
    )


def ghosting_churn_lift(matrix: DataFrame) -> DataFrame:
    """Return one row of churn and retention by ghosting status, with lift in percentage points."""

    def churn_pct(in_group: Column) -> Column:
        group_pct = F.when(
            in_group & is_set("is_churned"), F.col("pct_within_ghost_group")
        )
        return F.coalesce(F.max(group_pct), F.lit(0.0))

    return matrix.agg(
        churn_pct(is_set("is_ghosted")).alias("ghosted_churn_pct"),
        churn_pct(~is_set("is_ghosted")).alias("responded_churn_pct"),
    ).withColumns(
        {
            "ghosted_retained_pct": difference(100, "ghosted_churn_pct", 1),
            "responded_retained_pct": difference(100, "responded_churn_pct", 1),
            "lift_pp": difference("ghosted_churn_pct", "responded_churn_pct", 1),
        }
    )


def applicant_pathway(users: DataFrame) -> DataFrame:
    """Return the six Sankey diagram edges from all applicants to churned or retained.

    Applicants who are not yet eligible for churn count as retained.
    """
    ghosted = is_set("is_ghosted")
    churned = is_set("is_churned")
    # Each edge is (source node, target node, user condition).
    edges = (
        ("All Applicants", "Ghosted", ghosted),
        ("All Applicants", "Not Ghosted", ~ghosted),
        ("Ghosted", "Churned (post-ghost)", ghosted & churned),
        ("Ghosted", "Retained (post-ghost)", ghosted & ~churned),
        ("Not Ghosted", "Churned (no ghost)", ~ghosted & churned),
        ("Not Ghosted", "Retained (no ghost)", ~ghosted & ~churned),
    )
    rows = [
        F.struct(
            F.lit(source).alias("source_node"),
            F.lit(target).alias("target_node"),
            F.count_if(condition).alias("users"),
        )
        for source, target, condition in edges
    ]
    applicants = users.filter(is_set("did_apply"))
    return applicants.agg(F.array(*rows).alias("edges")).select(F.inline("edges"))


def ghosting_lift_by(
    users: DataFrame, by: Sequence[str] = ("source",), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the churn lift of ghosted applicants per group, with a 95% margin of error.

    Both are in percentage points, and null if a group lacks ghosted or non-ghosted applicants.
    """
    ghosted = is_set("is_ghosted")
    churned = is_set("is_churned")
    counts = (
        tenured_applicants(users, rules)
        .groupBy(*by)
        .agg(
            F.count_if(ghosted).alias("ghosted_users"),
            F.count_if(ghosted & churned).alias("ghosted_churned"),
            F.count_if(~ghosted).alias("responded_users"),
            F.count_if(~ghosted & churned).alias("responded_churned"),
        )
    )
    variance = _churn_rate_variance("ghosted") + _churn_rate_variance("responded")
    return counts.withColumns(
        {"lift_pp": _lift_pp(), "margin_pp": 100 * Z_95 * F.sqrt(variance)}
    )


def _churn_rate_variance(arm: str) -> Column:
    sample_size = F.col(f"{arm}_users")
    rate = F.try_divide(F.col(f"{arm}_churned"), sample_size)
    return F.try_divide(rate * (1 - rate), sample_size)


def _lift_pp() -> Column:
    """Compute the churn rate difference over a common denominator, so it is rounded only once."""
    ghosted, responded = (
        F.col(f"{arm}_users").cast("double") for arm in ("ghosted", "responded")
    )
    numerator = (
        F.col("ghosted_churned") * responded - F.col("responded_churned") * ghosted
    )
    return pct(numerator, ghosted * responded)
