"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seekerlens.operators.funnel import funnel_first_touch
from seekerlens.operators.staging import stage_events
from seekerlens.operators.users import summarize_activity, user_activity, user_summary
from seekerlens.plans.lineage import new_work_folder
from seekerlens.sources.csv_exports import CsvExports, exports_from_lines
from seekerlens.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "raw_events")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "event_deliveries")


def exports(spark: SparkSession, data_dir: str) -> CsvExports:
    return exports_from_lines(table(spark, data_dir, "export_lines"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events and stage them on the fly."""
    return stage_events(raw_events(spark, data_dir))


def first_touch(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Return each user's first timestamp per funnel step, with only the requested dimensions."""
    return funnel_first_touch(events(spark, data_dir), dimensions=dimensions)


def activity(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Return per-user activity, with only the requested dimensions."""
    return user_activity(events(spark, data_dir), dimensions)


def users(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Return the user summary, with only the requested dimensions."""
    return user_summary(events(spark, data_dir), dimensions=dimensions)


def lazy_users(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Return `users` as a lazy plan. Selecting only counts and flags skips timestamp parsing."""
    return summarize_activity(activity(spark, data_dir, dimensions))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse under the shared checkpoint directory."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))
