"""Platform KPI, ghosting, weekly trend and lifetime value queries."""

from pyspark.sql import DataFrame, SparkSession

from seekerlens.operators import (
    ghosting,
    growth,
    history,
    kpis,
    scorecard,
    trend,
    value,
)
from seekerlens.queries import inputs


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the platform's activation, ghosting, churn, relevance and segment sizes."""
    return kpis.kpi_summary(inputs.users(spark, data_dir))


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of users across high, medium and low engagement."""
    return kpis.engagement_distribution(
        kpis.kpi_summary(inputs.lazy_users(spark, data_dir))
    )


def platform_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine activation, ghosting, churn and relevance into one health score."""
    return kpis.platform_health(kpi_summary(spark, data_dir))


def aarrr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report acquisition, activation, retention, referral and revenue."""
    return kpis.aarrr_summary(inputs.users(spark, data_dir, ["source"]))


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activation, ghosting, churn and activity across engagement segments."""
    return kpis.sort_by_engagement(kpis.segment_kpis(inputs.users(spark, data_dir)))


def segment_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recruiter response rate for applicants in each engagement segment."""
    return kpis.sort_by_engagement(
        kpis.segment_response_rate(inputs.lazy_users(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who moved to a higher engagement segment in the last four weeks."""
    return history.segment_migration(inputs.events(spark, data_dir))


def weekly_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the KPIs and health score as of the end of each week."""
    return history.weekly_health_history(inputs.events(spark, data_dir))


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acquisition sources on metrics ranging from funnel completion to ROI."""
    return scorecard.source_scorecard(inputs.events(spark, data_dir))


def ghosting_churn_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ghosting and churn for applicants with enough tenure to churn."""
    return ghosting.ghosting_churn_matrix(inputs.users(spark, data_dir))


def ghosting_churn_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn lift of ghosted over non-ghosted applicants, in percentage points."""
    return ghosting.ghosting_churn_lift(ghosting_churn_matrix(spark, data_dir))


def ghosting_lift_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test within each source whether ghosted applicants churn more, at 95% confidence."""
    return ghosting.ghosting_lift_by(inputs.users(spark, data_dir, ["source"]))


def applicant_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all applicants by ghosting status, then by churned or retained."""
    return ghosting.applicant_pathway(inputs.users(spark, data_dir))


def weekly_active_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's searchers, applicants and users who did both."""
    return trend.weekly_active_applicants(inputs.events(spark, data_dir))


def north_star_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly active applicants with their growth and four-week moving average."""
    return trend.north_star_trend(weekly_active_applicants(spark, data_dir))


def north_star_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest, peak and mean number of weekly active applicants."""
    return trend.north_star_headline(north_star_trend(spark, data_dir))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each week's active users into new, retained and returning, and count lapsed users."""
    return growth.weekly_growth_accounting(inputs.events(spark, data_dir))


def active_user_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project weekly active users twelve weeks ahead."""
    return growth.active_user_projection(weekly_growth_accounting(spark, data_dir))


def user_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's lifetime value and acquisition cost."""
    return value.user_ltv(inputs.users(spark, data_dir, ["source"]))


def ltv_cac_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segment and source combinations by LTV:CAC ratio."""
    return value.ltv_cac_summary(
        value.user_ltv(inputs.lazy_users(spark, data_dir, ["source"]))
    )


def ltv_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum lifetime value for all users, ghosted users and churned users."""
    return value.ltv_at_risk(user_ltv(spark, data_dir))


def ltv_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of lifetime value for each engagement segment."""
    return value.ltv_distribution(
        value.user_ltv(inputs.lazy_users(spark, data_dir, ["source"]))
    )


def automated_account_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much automated accounts contribute to applications and lifetime value."""
    return value.automated_account_impact(inputs.users(spark, data_dir, ["source"]))
