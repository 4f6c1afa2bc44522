"""User-level queries: summaries, journeys and outreach lists."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from seekerlens.jobs.exports import export_reengagement_list
from seekerlens.operators import journeys, outreach, users
from seekerlens.plans.lineage import materialize, new_work_folder
from seekerlens.queries import inputs
from seekerlens.vocabulary import DIMENSIONS

DEFAULT_AS_OF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and first and last event times per user."""
    return users.user_activity(inputs.events(spark, data_dir))


def user_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user activity with the days since each user's first and last event."""
    return users.user_recency(materialize(user_activity(spark, data_dir)))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user recency with activated, ghosted and churned flags."""
    return users.user_lifecycle(user_recency(spark, data_dir))


def user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user activity with job relevance and recruiter response rate."""
    return users.user_scores(user_activity(spark, data_dir))


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user activity with each user's engagement segment."""
    return users.engagement_segments(user_activity(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity, recency, lifecycle, scores and segment in one row."""
    return inputs.users(spark, data_dir, DIMENSIONS)


def user_lifecycle_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each user's point-in-time recency and lifecycle status at `as_of`."""
    return users.user_lifecycle_as_of(inputs.events(spark, data_dir), as_of)


def behavior_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by whether they applied, activated and received a response."""
    return users.behavior_groups(inputs.activity(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each action to its logged session and aggregate per session."""
    return journeys.user_sessions(inputs.events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive actions across all user journeys."""
    return journeys.event_transitions(inputs.events(spark, data_dir))


def churn_exit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last three actions of churned users."""
    events = inputs.events(spark, data_dir)
    return journeys.churn_exit_paths(events, users.user_summary(events, dimensions=()))


def application_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each application to the next invite and flag the follow-ups that became due."""
    return outreach.application_followups(inputs.events(spark, data_dir))


def first_week_nudge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new users who have not activated yet, with their recommended next step."""
    return outreach.first_week_nudge_list(inputs.events(spark, data_dir))


def reengagement_list(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export inactive ghosted users, ranked by value at risk."""
    summary = inputs.users(spark, data_dir, ["source"])
    return export_reengagement_list(summary, folder or new_work_folder(spark, "export"))
