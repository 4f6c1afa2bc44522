"""Streaming jobs for the delivery feed: staging, event counts and data quality monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seekerlens.functions.labels import first_match
from seekerlens.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    parse_timestamp,
    week_index,
)
from seekerlens.operators.staging import (
    is_complete,
    rejected_rows,
    stage_events,
    filter_timestamped_events,
)
from seekerlens.plans.lineage import materialize
from seekerlens.sources import schemas
from seekerlens.sources.batched import BatchFolders, KeyedTable, apply_deltas
from seekerlens.streaming.job import AggregateJob, StreamJob


class StageEvents(StreamJob):
    """Appends each delivery exactly once to a month-partitioned staging table or to quarantine."""

    input_schema = schemas.DELIVERIES_SCHEMA

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writers = {
            "stg_events": stage_events(stream_df).writeStream.partitionBy(
                "event_month"
            ),
            "quarantine": rejected_rows(stream_df).writeStream,
        }
        return {
            table: writer.format("parquet").option("path", f"{self.root}/{table}")
            for table, writer in writers.items()
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.STAGED_DELIVERIES_SCHEMA).parquet(
            f"{self.root}/stg_events"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected deliveries with the names of their missing columns."""
        schema = f"{schemas.DELIVERIES_SCHEMA}, missing_columns array<string>"
        return self.spark.read.schema(schema).parquet(f"{self.root}/quarantine")


class DailyUniqueEvents(StreamJob):
    """Counts events per day and type, excluding duplicates and events more than a week late.

    Deduplication uses a date-partitioned table instead of Spark's state store. Each batch reads
    only the partitions for its own dates, so older dates add no cost and events can arrive in any
    order. New events are stored under the batch ID and added to the counts exactly once.
    """

    input_schema = schemas.DELIVERIES_SCHEMA
    max_delay_seconds = 7 * DAY

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        dedup_keys = ["event_id", "created_at", "event_type", "event_date"]
        self.seen = KeyedTable(
            spark, f"{root}/seen_events", dedup_keys, F.unix_date("event_date")
        )
        self.counts = BatchFolders(spark, f"{root}/counts")

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        deadline = add_seconds("created_at", self.max_delay_seconds)
        accepted_df = filter_timestamped_events(stage_events(stream_df)).filter(
            F.col("received_at") <= deadline
        )
        return {
            "counts": accepted_df.select(*self.seen.keys).writeStream.foreachBatch(
                self._count
            )
        }

    def result(self) -> DataFrame | None:
        return self.counts.latest()

    def _count(self, events_df: DataFrame, batch_id: int) -> None:
        new_events_df = materialize(events_df.distinct())
        existing_df = self.seen.read(before=batch_id, matching=new_events_df)
        if existing_df is not None:
            new_events_df = new_events_df.join(existing_df, self.seen.keys, "left_anti")
        self.seen.upsert(batch_id, new_events_df)
        group_keys = ["event_date", "event_type"]
        deltas_df = self.seen.upserted(batch_id).select(
            *group_keys, F.lit(1).alias("unique_events")
        )
        self.counts.write(
            batch_id,
            apply_deltas(self.counts.latest(before=batch_id), deltas_df, group_keys),
        )


class FeedQuality(AggregateJob):
    """Counts hourly deliveries by status: rejected, bad timestamp, future-dated, late, on time."""

    input_schema = schemas.DELIVERIES_SCHEMA
    keys = ("hour_start",)
    late_after_seconds = HOUR

    def part(self, path: str) -> Column:
        return week_index("hour_start")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        event_time = F.col("happened_at")
        received_at = F.col("received_at")
        failure_conditions = {
            "rejected": ~is_complete(),
            "bad_timestamps": event_time.isNull(),
            "future_dated": event_time > received_at,
            "late": received_at > add_seconds(event_time, self.late_after_seconds),
        }
        status = first_match(
            ((condition, name) for name, condition in failure_conditions.items()),
            "on_time",
        )
        counts = (
            F.count_if(F.col("verdict") == name).alias(name)
            for name in (*failure_conditions, "on_time")
        )
        hour_start = F.timestamp_seconds(
            F.floor(F.unix_seconds(received_at) / HOUR) * HOUR
        )
        return (
            stream_df.withColumn("happened_at", parse_timestamp("created_at"))
            .withColumn("verdict", status)
            .groupBy(hour_start.alias("hour_start"))
            .agg(F.count("*").alias("deliveries"), *counts)
        )
