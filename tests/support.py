"""Helpers for building test inputs and comparing results."""

import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from seekerlens.operators.staging import stage_events
from seekerlens.queries.sql import sql_definition
from tests.awkward_data import SCHEMAS


def make_event(user_id, event_type, created_at, **fields):
    """Build a raw event. The default event ID combines the user, event type and timestamp."""
    return {
        "event_id": f"{user_id}/{event_type}/{created_at}",
        "user_id": user_id,
        "event_type": event_type,
        "created_at": created_at,
        **fields,
    }


def make_delivery(delivery_id, received_at, raw_event):
    received_ts = datetime.fromisoformat(received_at)
    return {"delivery_id": delivery_id, "received_at": received_ts, **raw_event}


def offset_timestamp(start, **offset):
    """Return `start` plus `timedelta(**offset)` as a timestamp string."""
    return str(datetime.fromisoformat(start) + timedelta(**offset))


def create_input_df(spark, table_name, records):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), SCHEMAS[table_name])
    )


def raw(spark, records):
    return create_input_df(spark, "raw_events", records)


def create_deliveries_df(spark, records):
    return create_input_df(spark, "event_deliveries", records)


def create_staged_events_df(spark, records):
    return stage_events(raw(spark, records))


def records(df):
    """Collect a DataFrame or Arrow table as dictionaries with naive UTC timestamps."""
    return _to_normalized_arrow(df).to_pylist()


def rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = _to_normalized_arrow(df)
    selected = table.select(columns or table.column_names).to_pylist()
    return sorted((tuple(record.values()) for record in selected), key=_sort_key)


def collect_single_record(df):
    (record,) = records(df)
    return record


def run_reference_sql(data_dir, definition):
    """Run a SQL definition in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        return pa.table(connection.sql(sql_definition(definition)))


def assert_frames_equal(actual, expected):
    """Assert equal schemas and rows in any order, comparing doubles to nine significant digits."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def unreadable(files):
    """Temporarily corrupt `files` so that any job that reads one fails."""
    contents = {path: path.read_bytes() for path in files}
    assert contents
    try:
        for path, content in contents.items():
            path.write_bytes(bytes(len(content)))
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


def simulate_executor_loss(spark):
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def count_shuffled_rows(spark, action):
    """Run `action` and return the number of shuffle records its jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark, action):
    """Run `action` and return the number of input records its jobs read."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark, action):
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    # Spark evicts skipped stages from the status store first. They did no I/O, so ignore them.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def list_data_files(root):
    """Return the relative paths of Parquet files under `root`. Rewritten files get new names."""
    return {path.relative_to(root) for path in Path(root).rglob("*.parquet")}


def simulate_interrupted_write(df, output_dir):
    """Write a data file without a success marker, as an interrupted write would."""
    Path(output_dir).mkdir(parents=True)
    pq.write_table(df.toArrow(), Path(output_dir) / "part-0.parquet")


def _to_normalized_arrow(df):
    table = df if isinstance(df, pa.Table) else df.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
