"""Streaming user activity, funnel and north-star metrics computed from raw events.

Totals are updated incrementally: each batch subtracts the changed users' previous contributions and
adds their new ones. This also retracts funnel steps when a late event invalidates their order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seekerlens.operators.funnel import (
    funnel_first_touch,
    unpivot_step_totals,
    strict_columns,
    with_progress,
    with_conversion_rates,
)
from seekerlens.operators.staging import stage_events, filter_timestamped_events
from seekerlens.operators.trend import user_weeks, weekly_contributions
from seekerlens.operators.users import activity_measures
from seekerlens.plans.rollup import aggregate_per_user, min_measures
from seekerlens.sources import schemas
from seekerlens.sources.batched import SIGN_COLUMN, BatchFolders, apply_deltas
from seekerlens.streaming.job import AggregateJob
from seekerlens.vocabulary import DIMENSIONS


class UserActivity(AggregateJob):
    """Maintains the output of `users.user_activity` incrementally."""

    input_schema = schemas.RAW_EVENTS_SCHEMA
    keys = ("user_id",)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_per_user(
            stage_events(stream_df), [*min_measures(DIMENSIONS), *activity_measures()]
        )


class FunnelMetrics(AggregateJob):
    """Publishes the six-step strict funnel after every batch."""

    input_schema = schemas.RAW_EVENTS_SCHEMA
    keys = ("user_id",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.funnel = BatchFolders(spark, f"{root}/funnel_metrics")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return funnel_first_touch(stage_events(stream_df), dimensions=())

    def after_batch(self, batch_id: int) -> None:
        progress_df = with_progress(self.table.change_feed(batch_id))
        deltas_df = progress_df.agg(
            *(
                F.sum(F.col(step) * F.col(SIGN_COLUMN)).alias(step)
                for step in strict_columns()
            )
        )
        counts_df = apply_deltas(
            self.funnel.latest(before=batch_id),
            unpivot_step_totals(deltas_df),
            ["step_num", "step_name"],
        )
        self.funnel.write(batch_id, with_conversion_rates(counts_df))

    def result(self) -> DataFrame | None:
        return self.funnel.latest()


class WeeklyActiveApplicants(AggregateJob):
    """Maintains exact weekly counts of searchers and applicants, including past weeks."""

    input_schema = schemas.RAW_EVENTS_SCHEMA
    keys = ("event_week", "user_id")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.weeks = BatchFolders(spark, f"{root}/weekly_counts")

    def part(self, path: str) -> Column:
        return F.replace("event_week", F.lit("-"))

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return user_weeks(filter_timestamped_events(stage_events(stream_df)))

    def after_batch(self, batch_id: int) -> None:
        delta_cols = (
            (contribution * F.col(SIGN_COLUMN)).alias(name)
            for name, contribution in weekly_contributions().items()
        )
        deltas_df = self.table.change_feed(batch_id).select("event_week", *delta_cols)
        self.weeks.write(
            batch_id,
            apply_deltas(self.weeks.latest(before=batch_id), deltas_df, ["event_week"]),
        )

    def result(self) -> DataFrame | None:
        return self.weeks.latest()
