"""Test the DataFrame utilities shared by the operators."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seekerlens.llm.frames import (
    bounded_sample,
    group_by_bucket,
    collect_most_frequent,
    checkpoint_and_cleanup,
    with_prefix_sums,
)
from tests.support import get_query_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where about 90% of rows have key 0 and three rows have key 2."""
    return spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 3, 2, int(id % 10 = 0)) AS key"
    )


def test_sliced_prefix_sums_match_single_window_per_key(skewed):
    value = F.col("doc_id") % 7
    sliced_df = skewed.withColumn("slice", F.floor(F.col("doc_id") / 100))
    actual_df = with_prefix_sums(
        sliced_df, {"before": value}, keys=["key"], slice_by=["slice"], order=["doc_id"]
    )
    expected_sum = (
        F.sum(value).over(Window.partitionBy("key").orderBy("doc_id")) - value
    )
    assert rows(actual_df, "doc_id", "before") == rows(
        skewed.select("doc_id", expected_sum.alias("before"))
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(skewed):
    sample_df = bounded_sample(skewed, 90, "key")
    assert Counter(key for _, key in rows(sample_df)) == {0: 30, 1: 30, 2: 3}
    assert rows(bounded_sample(skewed.repartition(3), 90, "key")) == rows(sample_df)
    assert rows(bounded_sample(skewed, 2, "key"), "key") == [(0,), (1,)]


@pytest.mark.parametrize(("limit", "expected"), [(0, []), (2, [9]), (3, [5, 5, 9])])
def test_most_frequent_excludes_ties_that_exceed_limit(spark, limit, expected):
    counts_df = spark.sql("SELECT explode(array(5, 1, 9, 5)) AS count")
    assert (
        sorted(collect_most_frequent(counts_df, limit)["count"].to_pylist()) == expected
    )


def test_checkpointed_result_does_not_depend_on_executor_state(skewed):
    counts_df = skewed.groupBy("key").count()
    checkpointed_df = checkpoint_and_cleanup(counts_df.select("*"))
    assert "Exchange" not in get_query_plan(checkpointed_df)
    assert b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()
    assert rows(checkpointed_df) == rows(counts_df) == [(0, 2698), (1, 299), (2, 3)]


@pytest.mark.parametrize(("buckets", "tasks"), [(3, 3), (40, 8), (160, 20)])
def test_partitions_are_balanced_and_scale_with_bucket_count(spark, buckets, tasks):
    buckets_df = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    partition_ids_df = (
        group_by_bucket(buckets_df, buckets).count().select(F.spark_partition_id())
    )
    assert list(Counter(rows(partition_ids_df)).values()) == [buckets // tasks] * tasks
