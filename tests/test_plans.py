"""Test that skew-safe plans match the equivalent plain window or join."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seekerlens.plans import joins
from seekerlens.plans.lineage import (
    CHECKPOINT_SETTING,
    materialize,
    new_work_folder,
    get_checkpoint_dir,
)
from seekerlens.plans.ordering import MIN, SUM, with_row_number, with_running_aggregate
from tests.support import (
    assert_frames_equal,
    simulate_executor_loss,
    collect_single_record,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Create 3,000 rows, half of them on one hot key, with a null value in every seventh row."""
    row_id = F.col("id")
    return spark.range(3000).select(
        row_id,
        F.when(row_id % 2 == 0, 0).otherwise(row_id % 31).alias("key"),
        F.floor(row_id / 40).alias("day"),
        F.when(row_id % 7 != 0, F.pmod(F.hash(row_id), F.lit(1000))).alias("value"),
    )


@pytest.mark.parametrize("fold", [SUM, MIN], ids=["sum", "min"])
@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_running_aggregate_matches_plain_window(skewed, fold, direction):
    order = direction("id")
    expected_col = fold.aggregate("value").over(
        Window.partitionBy("key").orderBy(order)
    )
    actual_df = with_running_aggregate(
        skewed,
        "running",
        fold,
        F.col("value"),
        keys=["key"],
        slice_by="day",
        order=[order],
    )
    assert_frames_equal(actual_df, skewed.withColumn("running", expected_col))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_number_matches_plain_window_across_range_partitions(spark, skewed, keys):
    order = [F.desc("value"), "id"]
    expected_col = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_frames_equal(
            with_row_number(skewed, "n", order, keys),
            skewed.withColumn("n", expected_col),
        )


@pytest.mark.parametrize("spread_keys", [2, 1000])
def test_salted_join_matches_plain_join(skewed, monkeypatch, spread_keys):
    monkeypatch.setattr(joins, "MAX_SPREAD_KEYS", spread_keys)
    lookup_df = skewed.groupBy("key").count().filter("key != 5")
    salted_df = joins.salted_join(skewed, lookup_df, "key", "count", rows_per_share=20)
    assert_frames_equal(salted_df, skewed.join(lookup_df, "key"))


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(
        (F.col("id") * 0).alias("key")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = joins.salted_join(
            duplicates_df, duplicates_df.groupBy("key").count(), "key", "count", 100
        )
        partition_counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert (
            collect_single_record(
                partition_counts_df.agg(F.max("count").alias("rows"))
            )["rows"]
            <= 6400 / 3
        )


def test_results_survive_executor_loss(spark, skewed):
    numbered_df = with_row_number(materialize(skewed.distinct()), "n", ["value", "id"])
    expected_rows = sorted(numbered_df.collect())
    simulate_executor_loss(spark)
    assert sorted(numbered_df.collect()) == expected_rows


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (new_work_folder(spark, "trial") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(get_checkpoint_dir(spark))


def make_stub_session(master, conf):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_checkpoint_dir_is_read_from_cluster_config():
    cluster_session = make_stub_session("yarn", {CHECKPOINT_SETTING: "/shared"})
    assert get_checkpoint_dir(cluster_session) == "/shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with("/shared")


def test_checkpoint_config_is_optional_only_in_local_mode():
    assert Path(get_checkpoint_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_stub_session("yarn", {}))
