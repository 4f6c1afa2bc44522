"""Test that writes, lookups and reads on large tables avoid unnecessary shuffles."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seekerlens.incremental.events import AppendedEvents, CorrectedEvents
from seekerlens.plans import joins
from seekerlens.sources import folders
from tests.support import list_data_files, rows, settings, count_shuffled_rows

LOGGED, SENT = 20_000, 400


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower size thresholds and disable auto-broadcast to force the large-table code paths."""
    monkeypatch.setattr(folders, "MIN_ROWS_PER_FILE", 1, raising=False)
    monkeypatch.setattr(joins, "FEW_KEYS", 0, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def generate_events_df(spark, start, end, city):
    return spark.range(start, end, numPartitions=2).selectExpr(
        "string(id) AS event_id",
        "'u' AS user_id",
        "'signup' AS event_type",
        "string(date'2024-01-01' + int(id % 60)) AS created_at",
        "'mobile' AS device",
        f"'{city}' AS city",
        "'email' AS source",
    )


@pytest.fixture
def log(spark):
    return generate_events_df(spark, 0, LOGGED, "Oslo")


@pytest.fixture
def batch(spark):
    """Return a batch of deliveries: half updates to existing events, half new events."""
    events_df = generate_events_df(
        spark, LOGGED - SENT // 2, LOGGED + SENT // 2, "Bergen"
    )
    numeric_id = F.col("event_id").cast("long")
    return events_df.withColumns(
        {"delivery_id": numeric_id, "received_at": F.timestamp_seconds(numeric_id)}
    )


def test_staging_and_rebuild_avoid_shuffling_event_log(
    spark, warehouse, log, batch, as_if_large
):
    table = AppendedEvents(warehouse)
    assert count_shuffled_rows(spark, lambda: table.start_from(log)) < 0.01 * LOGGED
    assert count_shuffled_rows(spark, lambda: table.merge(0, batch)) < 1.3 * LOGGED
    merged_rows = rows(table.read())
    assert count_shuffled_rows(spark, lambda: table.rebuild(log)) < 0.2 * LOGGED
    assert rows(table.read()) == merged_rows
    assert rows(table.read().groupBy("city").count()) == [
        ("Bergen", SENT // 2),
        ("Oslo", LOGGED),
    ]
    for file in Path(warehouse.path(table.TABLE)).rglob("*.parquet"):
        timestamps = pq.ParquetFile(file).read()["created_at"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_corrected_events_are_shuffled_only_once(
    spark, warehouse, log, batch, as_if_large
):
    table = CorrectedEvents(warehouse)
    assert count_shuffled_rows(spark, lambda: table.start_from(log)) < 1.1 * LOGGED
    assert count_shuffled_rows(spark, lambda: table.merge(0, batch)) < 0.2 * LOGGED
    assert count_shuffled_rows(spark, lambda: table.read().toArrow()) < 0.2 * LOGGED
    city_counts_df = (
        table.read().groupBy("city").agg(F.count("*"), F.count_distinct("event_id"))
    )
    assert rows(city_counts_df) == [
        ("Bergen", SENT, SENT),
        ("Oslo", *[LOGGED - SENT // 2] * 2),
    ]


@pytest.mark.parametrize(
    ("words", "kind"), [(1, "long"), (1000, "long"), (1000, "int")]
)
def test_filter_by_keys_is_exact(spark, monkeypatch, as_if_large, words, kind):
    monkeypatch.setattr(joins, "MAX_WORDS", words)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    keys_df = spark.range(200).selectExpr(
        f"cast(nullif(id * 3 % 300, 0) AS {kind}) AS key"
    )
    for how in ("semi", "anti"):
        expected = [
            (row_id,) for row_id in range(600) if (row_id % 3 == 0) == (how == "semi")
        ]
        assert rows(joins.filter_by_keys(df, keys_df, how, 200), "id") == expected


def test_small_files_and_oversized_tasks_require_shuffle(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(
        2 * parallelism * folders.MIN_ROWS_PER_FILE, numPartitions=parallelism
    )
    assert (
        folders.estimate_write_tasks(df.selectExpr("nullif(id % 2, 0)")) == parallelism
    )
    assert folders.estimate_write_tasks(df.selectExpr("id % 3")) is None
    assert folders.estimate_write_tasks(df.filter("id < 0")) is None
    monkeypatch.setattr(folders, "MAX_ROWS_PER_TASK", folders.MIN_ROWS_PER_FILE)
    assert folders.estimate_write_tasks(df.selectExpr("id % 2")) is None


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, warehouse):
    def publish_and_get_codecs():
        warehouse.publish("numbers", spark.range(1))
        return {
            file.suffixes[-2] for file in list_data_files(warehouse.path("numbers"))
        }

    assert publish_and_get_codecs() == {".zstd"}
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert publish_and_get_codecs() == {".snappy"}
