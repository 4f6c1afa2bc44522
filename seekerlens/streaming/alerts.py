"""Alerts for applicants who have waited too long for a first response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekerlens.functions.labels import is_event_type
from seekerlens.functions.times import HOUR, add_seconds
from seekerlens.operators.outreach import FOLLOW_UP_HOURS
from seekerlens.operators.staging import stage_events
from seekerlens.plans.rollup import LAST_ACTIVE, first_event_time, aggregate_per_user
from seekerlens.sources import schemas
from seekerlens.sources.batched import (
    DELETED_COLUMN,
    BatchFolders,
    KeyedTable,
    hash_bucket,
)
from seekerlens.streaming.job import AggregateJob
from seekerlens.vocabulary import INTERVIEW_INVITE, JOB_APPLY


class GhostingAlerts(AggregateJob):
    """Maintains one alert per applicant and follow-up deadline that passed without an invite.

    The clock is the maximum event time across all users, so inactive users also trigger alerts. A
    late-arriving application shifts an alert's deadline, and a late-arriving invite updates or
    retracts the alert. Each batch reads only its own users and the pending deadlines, which belong
    to the last week's applicants.
    """

    input_schema = schemas.RAW_EVENTS_SCHEMA
    keys = ("user_id",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.clock = BatchFolders(spark, f"{root}/clock")
        self.ahead = BatchFolders(spark, f"{root}/marks_ahead")
        path = f"{root}/alerts"
        bucket = hash_bucket(spark, path, "user_id")
        self.alerts = KeyedTable(spark, path, ["user_id", "mark_hours"], bucket)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        is_application = is_event_type(JOB_APPLY)
        is_invite = is_event_type(INTERVIEW_INVITE)
        # Other events only advance the clock, so they share one state row with a null user ID.
        events_df = stage_events(stream_df).withColumn(
            "user_id", F.when(is_application | is_invite, F.col("user_id"))
        )
        time_measures = [
            first_event_time("first_applied_at", is_application),
            first_event_time("invited_at", is_invite),
        ]
        return aggregate_per_user(events_df, [*time_measures, LAST_ACTIVE])

    def after_batch(self, batch_id: int) -> None:
        updates_df = self.table.upserted(batch_id)
        deadlines_df = _follow_up_deadlines(updates_df)
        event_times_df = updates_df.select("last_active_at")
        pending_df = self.ahead.latest(before=batch_id)
        if pending_df is not None:
            deadlines_df = deadlines_df.unionByName(
                pending_df.join(updates_df, "user_id", "left_anti")
            )
            event_times_df = event_times_df.unionByName(
                self.clock.latest(before=batch_id)
            )
        self.clock.write(
            batch_id,
            event_times_df.agg(F.max("last_active_at").alias("last_active_at")),
        )

        # Deadlines only move earlier and the clock only advances, so only invites retract alerts.
        is_answered = F.coalesce(F.col("invited_at") <= F.col("due_at"), F.lit(False))
        is_due = F.col("due_at") <= self.clock.read(batch_id).scalar()
        self.ahead.write(
            batch_id, deadlines_df.filter(~is_due & ~is_answered).hint("rebalance")
        )
        self.alerts.upsert(
            batch_id,
            deadlines_df.filter(is_due).withColumn(DELETED_COLUMN, is_answered),
        )

    def result(self) -> DataFrame | None:
        return self.alerts.read()


def _follow_up_deadlines(applicants_df: DataFrame) -> DataFrame:
    hours = F.explode(F.lit(list(FOLLOW_UP_HOURS.values())))
    due_at = add_seconds("first_applied_at", F.col("mark_hours") * HOUR)
    return applicants_df.withColumn("mark_hours", hours).select(
        "user_id",
        "mark_hours",
        "first_applied_at",
        due_at.alias("due_at"),
        "invited_at",
    )
