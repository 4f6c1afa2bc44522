"""Sessionize user activity into visits separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seekerlens.functions.labels import is_event_type
from seekerlens.functions.times import MINUTE, seconds_between, week_index
from seekerlens.operators.staging import stage_events, filter_timestamped_events
from seekerlens.plans.lineage import cached
from seekerlens.plans.rollup import (
    Measure,
    event_count,
    measure_aggregates,
    merge_aggregates,
)
from seekerlens.sources import schemas
from seekerlens.sources.batched import DELETED_COLUMN, KeyedTable
from seekerlens.streaming.job import StreamJob
from seekerlens.vocabulary import JOB_APPLY, RECRUITER_EVENTS


class UserVisits(StreamJob):
    """Maintains all visits, including open ones, and merges visits bridged by a late event.

    Spark's session windows would require a watermark and sort all of a user's events in one task.
    Instead, each batch is pre-aggregated to one partial visit per user and 30-minute bucket, since
    no visit-ending gap fits within a bucket. This limits each user to 48 partial or complete visits
    per day, regardless of event volume.

    Visits are partitioned by week, so a batch reads only the weeks of its events. A visit that
    crosses a week boundary is stored as two rows, which `result` merges.
    """

    input_schema = schemas.DELIVERIES_SCHEMA
    max_pause_seconds = 30 * MINUTE

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        keys = ["user_id", "week", "started_at"]
        self.visits = KeyedTable(spark, f"{root}/visits", keys, F.col("week"))

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = filter_timestamped_events(
            stage_events(stream_df).filter(~is_event_type(*RECRUITER_EVENTS))
        )
        projected_df = events_df.select("user_id", "event_type", "created_at")
        return {"visits": projected_df.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame | None:
        stored_df = self.visits.read()
        if stored_df is None:
            return None
        sessionized_df = self._numbered(stored_df, ["user_id"], F.col("started_at"))
        return (
            sessionized_df.groupBy("user_id", "visit")
            .agg(*merge_aggregates(_measures()))
            .drop("visit")
        )

    def _merge(self, events_df: DataFrame, batch_id: int) -> None:
        time_bucket = F.floor(
            F.unix_seconds("created_at") / self.max_pause_seconds
        ).alias("stretch")
        incoming_df = (
            events_df.groupBy(
                "user_id", week_index("created_at").alias("week"), time_bucket
            )
            .agg(*measure_aggregates(_measures()), F.lit(False).alias("is_stored"))
            .drop("stretch")
        )
        with cached(incoming_df) as partials_df:
            existing_df = self.visits.read(
                before=batch_id, matching=partials_df.select("user_id", "week")
            )
            if existing_df is not None:
                partials_df = partials_df.unionByName(
                    existing_df.withColumn("is_stored", F.lit(True))
                )
            self.visits.upsert(batch_id, self._changed_visits(partials_df))

    def _changed_visits(self, partials_df: DataFrame) -> DataFrame:
        """Return new and updated visits, plus a tombstone per stored visit merged into them."""
        is_stored = F.col("is_stored")
        is_visit_start = F.col("opens")
        visit_window = Window.partitionBy("user_id", "week", "visit")
        _, *measures = _measures()
        aggregates = {
            name: agg_func(name).over(visit_window) for name, agg_func, _ in measures
        }
        return (
            self._numbered(
                partials_df, ["user_id", "week"], F.col("started_at"), is_stored.desc()
            )
            .withColumns(
                {"is_changed": F.bool_or(~is_stored).over(visit_window), **aggregates}
            )
            .filter(F.col("is_changed") & (is_visit_start | is_stored))
            .select(
                *self.visits.keys, *aggregates, (~is_visit_start).alias(DELETED_COLUMN)
            )
        )

    def _numbered(
        self, partials_df: DataFrame, keys: list[str], *order_by: Column
    ) -> DataFrame:
        """Flag rows that start a visit (`opens`) and number the visits (`visit`) within `keys`."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        max_prior_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            seconds_between(max_prior_end, "started_at") > self.max_pause_seconds
        )
        flagged_df = partials_df.withColumn(
            "opens", F.coalesce(exceeds_gap, F.lit(True))
        )
        return flagged_df.withColumn("visit", F.count_if("opens").over(window))


def _measures() -> list[Measure]:
    return [
        Measure("started_at", F.min, "created_at"),
        Measure("ended_at", F.max, "created_at"),
        event_count("event_count"),
        event_count("job_applies", is_event_type(JOB_APPLY)),
    ]
