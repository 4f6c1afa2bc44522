"""Tests for batch-updated tables and their recovery from interrupted writes."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seekerlens.sources.batched import (
    BUCKETS_SETTING,
    DELETED_COLUMN,
    INITIAL_BATCH,
    BatchFolders,
    KeyedTable,
    hash_bucket,
)
from seekerlens.sources.warehouse import Warehouse
from tests.support import (
    list_data_files,
    simulate_interrupted_write,
    get_query_plan,
    rows,
    settings,
)

CHANGE_SCHEMA = pa.schema(
    {"key": pa.string(), "value": pa.int64(), DELETED_COLUMN: pa.bool_()}
)


def create_changes_df(spark, changes):
    """Create a DataFrame of upserts from a key-value mapping; a value of None marks a delete."""
    change_records = [
        {"key": key, "value": value, DELETED_COLUMN: value is None}
        for key, value in changes.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(change_records, CHANGE_SCHEMA))


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(5)
    expected_states = [{"a": 0, "b": 0}]
    KeyedTable(spark, str(tmp_path), ["key"]).create(
        create_changes_df(spark, expected_states[0]).drop(DELETED_COLUMN)
    )
    for batch_id in range(7):
        keys = rng.sample(["a", "b", "c", "", None], 3)
        changes = {key: rng.choice([batch_id, batch_id, None]) for key in keys}
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
        table.upsert(batch_id, create_changes_df(spark, changes))
        expected_states.append(
            {
                k: v
                for k, v in {**expected_states[-1], **changes}.items()
                if v is not None
            }
        )
    for batch_id, expected_state in enumerate(expected_states):
        actual_rows = rows(table.read(before=batch_id))
        assert (len(actual_rows), dict(actual_rows)) == (
            len(expected_state),
            expected_state,
        )
    assert dict(rows(table.read())) == expected_states[-1]
    superseded_paths = [
        folder.removeprefix(f"{tmp_path}/") for folder in table.superseded()
    ]
    assert superseded_paths == [
        *(f"snapshots/batch={batch_id}/part=0" for batch_id in (INITIAL_BATCH, 2)),
        *(f"changes/batch={batch_id}" for batch_id in range(6)),
    ]


def test_change_feed_emits_new_rows_and_retracts_replaced_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert table.read() is None
    table.upsert(0, create_changes_df(spark, {"a": 1, "b": 1, "c": 1}))
    table.upsert(1, create_changes_df(spark, {"a": 2, "b": None, "d": 2}))
    table.upsert(1, create_changes_df(spark, {"c": 99}))
    assert rows(table.change_feed(1)) == [
        ("a", 1, -1),
        ("a", 2, 1),
        ("b", 1, -1),
        ("d", 2, 1),
    ]


def test_partially_written_batch_is_ignored_and_overwritten(spark, tmp_path):
    batch_folders = BatchFolders(spark, str(tmp_path))
    batch_folders.write(0, spark.range(1))
    simulate_interrupted_write(spark.range(100), batch_folders.folder(1))
    assert rows(batch_folders.latest()) == [(0,)]
    batch_folders.write(1, spark.range(2))
    assert rows(batch_folders.latest()) == [(0,), (1,)]


def test_out_of_order_batch_is_rejected(spark, tmp_path):
    batch_folders = BatchFolders(spark, str(tmp_path))
    batch_folders.write(2, spark.range(1))
    with pytest.raises(ValueError, match="Batch 1 cannot follow batch 2"):
        batch_folders.write(1, spark.range(1))


def test_append_does_not_commit_pending_files_from_interrupted_write(spark, warehouse):
    warehouse.append("numbers", spark.range(0))
    pending_task_path = (
        f"{warehouse.path('numbers')}/_temporary/0/task_20240101_0001_m_000000"
    )
    simulate_interrupted_write(spark.range(100, 102), pending_task_path)
    warehouse.append("numbers", spark.range(2))
    assert rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_publish_replaces_all_partitions_despite_dynamic_overwrite_mode(
    spark, warehouse
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for partition in ("old", "new"):
            published_df = warehouse.publish(
                "parts", spark.sql(f"SELECT 1, '{partition}' AS part"), ["part"]
            )
    assert rows(published_df) == [(1, "new")]


def test_partitioned_keyed_table_matches_reference_dict(spark, tmp_path):
    rng, expected_state = random.Random(8), {}
    for batch_id in range(7):
        keys = rng.sample(["a", "b", "cc", "ddd", ""], 2)
        changes = {key: rng.choice([batch_id, None]) for key in keys}
        table = KeyedTable(
            spark, str(tmp_path), ["key"], F.length("key"), compact_every=2
        )
        table.upsert(batch_id, create_changes_df(spark, changes))
        expected_state = {
            key: value
            for key, value in {**expected_state, **changes}.items()
            if value is not None
        }
        assert rows(table.read()) == sorted(expected_state.items())


def test_lookups_and_compaction_prune_unaffected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], F.length("key"))
    table.create(create_changes_df(spark, {"k" * length: 0 for length in range(10)}))
    matched_df = table.read(
        matching=create_changes_df(spark, {"kkk": 0, "k" * 99: 0}).select("key")
    )
    assert rows(matched_df) == [("kkk", 0)]
    assert re.search(
        r"PartitionFilters: .*\(part#\d+ = 3\)", get_query_plan(matched_df, "formatted")
    )

    initial_files = list_data_files(tmp_path / "snapshots")
    table.upsert(0, create_changes_df(spark, {"kk": None, "kkk": 1}))
    table.compact()
    changed_files = list_data_files(tmp_path / "snapshots") ^ initial_files
    assert {str(path.parent) for path in changed_files} == {
        "batch=0/part=2",
        "batch=0/part=3",
    }
    assert dict(rows(table.read())) == {
        "k" * n: int(n == 3) for n in range(10) if n != 2
    }


def test_bucket_count_is_fixed_at_table_creation(spark, tmp_path):
    for num_buckets in ("3", "50"):
        with settings(spark, {BUCKETS_SETTING: num_buckets}):
            buckets_df = (
                spark.range(99)
                .select(hash_bucket(spark, str(tmp_path), "id"))
                .distinct()
            )
        assert rows(buckets_df) == [(0,), (1,), (2,)]


def test_failed_publish_keeps_previous_version_current(spark, warehouse):
    first_version_df = warehouse.publish("numbers", spark.range(2), labels=["first"])
    failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        warehouse.publish("numbers", failing_df, labels=["second"])
    reader = Warehouse(spark, warehouse.root)
    assert (rows(reader.read("numbers")), reader.labels("numbers")) == (
        [(0,), (1,)],
        {"first"},
    )

    warehouse.publish("numbers", spark.range(1))
    assert (rows(reader.read("numbers")), reader.labels("numbers")) == ([(0,)], set())
    assert rows(first_version_df) == [(0,), (1,)]
    assert [folder[-2:] for folder in reader.superseded("numbers")] == ["v0", "v1"]
