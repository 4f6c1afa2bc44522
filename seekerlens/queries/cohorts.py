"""Cohort, retention and decay queries."""

from pyspark.sql import DataFrame, SparkSession

from seekerlens.operators import decay, first_week, retention, value
from seekerlens.queries import inputs


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to daily, weekly and monthly cohorts based on their first event."""
    return retention.user_cohorts(inputs.activity(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's active days with their cohort and the weeks since their first day."""
    return retention.cohort_activity(inputs.events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's weekly retention rate for its first twelve weeks."""
    return retention.cohort_retention(cohort_activity(spark, data_dir))


def behavioral_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly retention of users who got a response, were ghosted, or never applied."""
    return retention.behavioral_retention_of_events(inputs.events(spark, data_dir))


def retention_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cohort by its week-4 retention and compute its decay since week 1."""
    return retention.retention_health(cohort_retention(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention into a cohort-by-week matrix."""
    return retention.retention_matrix(cohort_retention(spark, data_dir)).orderBy(
        "cohort_week"
    )


def retention_top_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention curves of the four cohorts with the longest observation period."""
    return retention.retention_top_cohorts(cohort_retention(spark, data_dir))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean week-1 and week-4 retention rates."""
    return retention.retention_summary(cohort_retention(spark, data_dir))


def cohort_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the completed week in which each cohort lost the most users."""
    return decay.cohort_decay(cohort_activity(spark, data_dir))


def retention_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each cohort's retention curve and forecast week-26 retention."""
    return decay.retention_curve_fit(cohort_decay(spark, data_dir))


def cohort_ltv_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's cumulative lifetime value to its acquisition cost."""
    return value.cohort_ltv_payback(inputs.events(spark, data_dir))


def activation_threshold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first-week search, view and application thresholds that predict retention."""
    return first_week.activation_threshold_scan(inputs.events(spark, data_dir))


def irrelevant_exposure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare application and retention rates by users' early exposure to irrelevant jobs."""
    return first_week.irrelevant_exposure_impact(inputs.events(spark, data_dir))


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to churn for each behaviour group."""
    return decay.churn_survival(inputs.users(spark, data_dir))
