"""Utilities for table directories on any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"

# Row count thresholds for writing without a shuffle.
MIN_ROWS_PER_FILE = 10_000
ROWS_PER_TASK = 1_000_000
MAX_ROWS_PER_TASK = 8_000_000

# Aggregate pushdown to Parquet footers is only supported by the DataSource V2 reader.
_FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def parquet_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a Parquet writer with static partition overwrite and success markers enabled.

    Both are Spark defaults, but clusters often override them. Unless the session sets a codec,
    files use Zstandard, which unlike Snappy also compresses random IDs.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return (
        df.write.format("parquet")
        .partitionBy(*partition_by)
        .option("compression", codec or "zstd")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def cluster_for_write(
    df: DataFrame, partition_column: str, *order: str, shuffle: bool = True
) -> DataFrame:
    """Cluster `df` by `partition_column` to avoid small files, and sort each file by `order`.

    Spark splits skewed partitions across tasks. Without `shuffle`, each task writes one file per
    partition value it holds; `estimate_write_tasks` checks whether those would be large enough.
    """
    clustered_df = df.hint("rebalance", partition_column) if shuffle else df
    return clustered_df.sortWithinPartitions(partition_column, *order)


def estimate_write_tasks(
    values: DataFrame, rows_per_partition: Sequence[int] | None = None
) -> int | None:
    """Estimate the task count to coalesce to for a shuffle-free write of these partition `values`.

    Return None if a shuffle is needed because files would be too small or a task is too large.

    Passing approximate `rows_per_partition` avoids scanning `values`. This assumes rows are evenly
    distributed across tasks, as they are after an aggregation.
    """
    if rows_per_partition is None:
        task_values_df = values.toDF("value").withColumn("task", F.spark_partition_id())
        counts = task_values_df.groupBy("value", "task").count()
        subtotals = (
            counts.groupingSets([["value"], ["task"]], "value", "task")
            .sum("count")
            .collect()
        )
        if any(
            row_count > MAX_ROWS_PER_TASK
            for _, task, row_count in subtotals
            if task is not None
        ):
            return None
        rows_per_partition = [
            row_count for _, task, row_count in subtotals if task is None
        ]
    total_rows = sum(rows_per_partition)
    num_tasks = max(
        values.sparkSession.sparkContext.defaultParallelism, total_rows // ROWS_PER_TASK
    )
    num_files = sum(min(row_count, num_tasks) for row_count in rows_per_partition)
    return (
        num_tasks
        if total_rows and total_rows >= num_files * MIN_ROWS_PER_FILE
        else None
    )


def create_footer_count_session(spark: SparkSession) -> SparkSession:
    """Create a session copy that counts rows from Parquet footers, leaving `spark` unchanged."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _FOOTER_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def count_parquet_rows(df: DataFrame) -> int | None:
    """Count rows in the input files of `df` from their footers; None if not backed by Parquet."""
    files = [_escape_glob(unquote(uri)) for uri in df.inputFiles()]
    if not files or not all(file.endswith(".parquet") for file in files):
        return None
    return (
        create_footer_count_session(df.sparkSession)
        .read.schema(StructType())
        .parquet(*files)
        .count()
    )


def has_marker(spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER) -> bool:
    """Return whether the file `marker` exists in `folder`."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    return file_system.exists(path)


def write_marker(spark: SparkSession, folder: str, marker: str, text: str = "") -> None:
    """Write a marker file containing `text` to `folder`."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, folder: str, marker: str) -> str:
    """Read the contents of a file written by `write_marker`."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def list_wildcard_values(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the values matched by the single ``*`` in `pattern` for paths under `folder`."""
    file_system, glob = _resolve_hadoop_path(spark, f"{_escape_glob(folder)}/{pattern}")
    paths = (
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )
    prefix, suffix = map(re.escape, pattern.split("*"))
    return [re.search(rf"/{prefix}([^/]*){suffix}$", path)[1] for path in paths]


def list_files(spark: SparkSession, location: str) -> list[str]:
    """List the URI paths of files at a file path, directory or glob, including hidden files."""
    file_system, glob = _resolve_hadoop_path(spark, location)
    matches = file_system.globStatus(glob)
    if not matches:
        raise FileNotFoundError(f"Nothing is at {location}")
    entries = (
        entry for match in matches for entry in file_system.listStatus(match.getPath())
    )
    return [entry.getPath().toUri().getRawPath() for entry in entries if entry.isFile()]


def _escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` matches literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", location)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for `location`. PySpark has no public API for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
