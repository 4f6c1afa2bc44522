"""Refresh run history, stored as an append-only warehouse table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.sources import schemas
from seekerlens.sources.warehouse import Warehouse

TABLE = "run_log"


def import_runs(warehouse: Warehouse, history_df: DataFrame) -> None:
    """Seed the run log from `history_df` if the log does not exist yet."""
    if not warehouse.has(TABLE):
        warehouse.append(TABLE, history_df)


def log_run(
    warehouse: Warehouse,
    *,
    events_generated: int | None,
    events_loaded: int | None,
    seconds: float,
    status: str,
) -> None:
    """Append a finished run with the next `run_id` and the current UTC time."""
    if warehouse.has(TABLE):
        existing_runs_df = warehouse.read(TABLE, schemas.RUN_LOG_SCHEMA)
    else:
        existing_runs_df = warehouse.spark.range(0).toDF("run_id")
    new_run_df = existing_runs_df.agg(
        (F.coalesce(F.max("run_id"), F.lit(0)) + 1).alias("run_id"),
        F.lit(f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S}").alias("run_at"),
        F.lit(events_generated).cast("long").alias("events_generated"),
        F.lit(events_loaded).cast("long").alias("events_loaded"),
        F.lit(round(seconds, 2)).cast("double").alias("duration_seconds"),
        F.lit(status).alias("status"),
    )
    warehouse.append(TABLE, new_run_df)


def latest_runs(warehouse: Warehouse, limit: int = 10) -> DataFrame:
    """Return the most recent runs, newest first, with `is_latest` set on the newest."""
    newest_first = F.desc("run_id")
    runs_df = (
        warehouse.read(TABLE, schemas.RUN_LOG_SCHEMA).orderBy(newest_first).limit(limit)
    )
    return runs_df.withColumn(
        "is_latest", F.row_number().over(Window.orderBy(newest_first)) == 1
    )
