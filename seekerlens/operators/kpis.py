"""Platform-wide and per-segment KPIs, computed from the user summary."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import bucketize, flag
from seekerlens.functions.rounding import mean_of_rounded, pct, ratio, to_scaled_int
from seekerlens.rules import DEFAULT_RULES, Rules

SEGMENTS = ("high", "medium", "low")
HEALTH_INPUTS = (
    "activation_rate_pct",
    "ghosting_rate_pct",
    "churn_rate_pct",
    "avg_relevance_score",
)

# Minimum score for each label; anything lower is poor.
HEALTH_THRESHOLDS = {"good": 65, "fair": 45}
RELEVANCE_THRESHOLDS = {"good": 0.6, "fair": 0.3}

# A retained user signed up at least this many days ago and was active within this many days.
RETAINED_DAYS = 30

# Metrics of the AARRR growth summary, in display order.
GROWTH_METRICS = ("Acquisition", "Activation", "Retention", "Referral", "Revenue")


def kpi_contributions() -> dict[str, Column]:
    """Return per-user contributions to the KPI totals that do not depend on the current time."""
    return {
        "activated_users": F.col("is_activated"),
        "applicants": F.col("did_apply"),
        "ghosted_users": F.col("is_ghosted"),
        "scored_users": flag(F.col("relevance_score").isNotNull()),
        "relevance_thousandths": F.coalesce(
            to_scaled_int("relevance_score", 3), F.lit(0)
        ),
    }


def kpi_totals(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return the aggregate expressions over users that produce the inputs to `kpi_rates`."""
    contributions = {
        **kpi_contributions(),
        "churn_eligible_users": flag(rules.churn.old_enough()),
        "churned_users": F.col("is_churned"),
    }
    sums = (F.sum(value).alias(name) for name, value in contributions.items())
    return [F.count("*").alias("total_users"), *sums]


def kpi_rates() -> dict[str, Column]:
    """Return expressions for the KPI rates and the average relevance score.

    Activation is relative to all users, ghosting to applicants and churn to churn-eligible users.
    """
    return {
        "activation_rate_pct": pct("activated_users", "total_users"),
        "ghosting_rate_pct": pct("ghosted_users", "applicants"),
        "churn_rate_pct": pct("churned_users", "churn_eligible_users"),
        "avg_relevance_score": ratio("relevance_thousandths", "scored_users", 0) / 1000,
    }


def kpi_summary(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row of platform-wide activation, ghosting, churn, relevance and segment sizes."""
    sizes = {
        _size_column(segment): F.count_if(F.col("engagement_segment") == segment)
        for segment in SEGMENTS
    }
    totals = users.agg(
        *kpi_totals(rules), *(size.alias(name) for name, size in sizes.items())
    )
    return totals.withColumns(kpi_rates()).select(
        "total_users",
        "activated_users",
        "activation_rate_pct",
        "ghosted_users",
        "ghosting_rate_pct",
        "churn_eligible_users",
        "churned_users",
        "churn_rate_pct",
        "avg_relevance_score",
        *sizes,
    )


def engagement_distribution(kpis: DataFrame) -> DataFrame:
    """Unpivot the three `kpi_summary` segment sizes to rows, with their percentage of all users."""
    rows = [
        F.struct(
            F.lit(segment).alias("engagement_segment"),
            F.col(_size_column(segment)).alias("users"),
        )
        for segment in SEGMENTS
    ]
    return kpis.select(F.inline(F.array(*rows)), "total_users").select(
        "engagement_segment", "users", pct("users", "total_users").alias("pct")
    )


def health_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the weighted sum of the four rounded KPIs; null if any is null, not capped at 100."""
    activation, ghosting, churn, relevance = (
        F.col(name).cast("decimal(18, 3)") for name in HEALTH_INPUTS
    )
    weights = rules.health
    components = (
        (weights.activation, activation),
        (weights.responsiveness, 100 - ghosting),
        (weights.retention, 100 - churn),
        (weights.relevance, 100 * relevance),
    )
    score = sum(F.lit(Decimal(str(weight))) * points for weight, points in components)
    return F.round(score, 1).cast("double").alias("health_score")


def platform_health(kpis: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the health score, its inputs, and good/fair/poor bands for health and relevance."""
    return kpis.select(health_score(rules), *HEALTH_INPUTS).withColumns(
        {
            "health_band": bucketize("health_score", HEALTH_THRESHOLDS, "poor"),
            "relevance_band": bucketize(
                "avg_relevance_score", RELEVANCE_THRESHOLDS, "poor"
            ),
        }
    )


def aarrr_summary(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per AARRR metric. Revenue is in dollars; the other four are user counts."""
    retained = (F.col("days_since_signup") >= RETAINED_DAYS) & (
        F.col("days_since_active") <= RETAINED_DAYS
    )
    cents = to_scaled_int(
        rules.prices.value("got_invite", "job_applies", "is_activated"), 2
    )
    metrics = {
        "Acquisition": (F.count("*"), "Everybody who appears in the log"),
        "Activation": (
            F.sum("is_activated"),
            "Have a complete profile and an application",
        ),
        "Retention": (
            F.count_if(retained),
            f"Still around {RETAINED_DAYS} or more days on",
        ),
        "Referral": (
            F.count_if(F.col("source") == "referral"),
            "Brought in by another user",
        ),
        "Revenue": (
            ratio(F.sum(cents), 100, 0),
            "Summed lifetime value in whole dollars",
        ),
    }
    totals = users.agg(
        *(value.cast("double").alias(name) for name, (value, _) in metrics.items())
    )
    rows = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).alias("value"),
            F.lit(description).alias("description"),
        )
        for name, (_, description) in metrics.items()
    ]
    return totals.select(F.inline(F.array(*rows)))


def segment_kpis(
    users: DataFrame, by: Sequence[str] = ("engagement_segment",)
) -> DataFrame:
    """Compute activation, ghosting, churn and activity metrics per segment.

    Unlike in `kpi_summary`, activation, ghosting and churn all use segment size as the denominator.
    """
    user_count = F.count("*")
    return users.groupBy(*by).agg(
        user_count.alias("users"),
        pct(F.sum("is_activated"), user_count).alias("activation_rate"),
        pct(F.sum("is_ghosted"), user_count).alias("ghosting_rate"),
        pct(F.sum("is_churned"), user_count).alias("churn_rate"),
        ratio(F.sum("job_views"), user_count, 1).alias("avg_job_views"),
        ratio(F.sum("job_applies"), user_count, 1).alias("avg_applies"),
        mean_of_rounded("relevance_score", 3).alias("avg_relevance"),
        _mean_response_pct().alias("avg_response_rate"),
    )


def segment_response_rate(users: DataFrame) -> DataFrame:
    """Compute recruiter response and ghosting rates for applicants in each engagement segment."""
    user_count = F.count("*")
    return (
        users.filter(F.col("job_applies") > 0)
        .groupBy("engagement_segment")
        .agg(
            user_count.alias("users"),
            _mean_response_pct().alias("avg_response_rate_pct"),
            pct(F.sum("is_ghosted"), user_count).alias("ghosting_rate_pct"),
        )
    )


def engagement_rank() -> Column:
    """Return the rank of `engagement_segment`: 1 for high, 2 for medium and 3 for low."""
    return F.array_position(F.lit(list(SEGMENTS)), F.col("engagement_segment"))


def sort_by_engagement(segments: DataFrame) -> DataFrame:
    """Sort a table of engagement segments from high to low."""
    return segments.orderBy(engagement_rank())


def _size_column(segment: str) -> str:
    return f"{segment}_engagement_users"


def _mean_response_pct() -> Column:
    rate_col = "recruiter_response_rate"
    return ratio(F.sum(to_scaled_int(rate_col, 3)), F.count(rate_col), 0) / 10
