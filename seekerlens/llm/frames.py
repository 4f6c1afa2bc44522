"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from seekerlens.plans.lineage import materialize

BUCKETS_PER_TASK = 8


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and delete its upstream shuffle files.

    Spark otherwise retains shuffle files until the next garbage collection, so a multi-stage job
    would need enough disk space for all of its stages at once.
    """
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group by ``bucket``, an integer less than `num_buckets`.

    Buckets should have similar, bounded workloads. They are assigned to partitions round-robin,
    since hash partitioning would cause skew. The partition count scales with the bucket count and
    can exceed ``spark.sql.shuffle.partitions``.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        num_buckets, max(shuffle_partitions, math.ceil(num_buckets / BUCKETS_PER_TASK))
    )
    return df.repartitionById(num_partitions, F.col("bucket")).groupBy("bucket")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on `keys` using null-safe equality, keeping the key columns from `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition).drop(
        *right_aliases.values()
    )


def with_prefix_sums(
    df: DataFrame,
    sum_exprs: Mapping[str, Column],
    *,
    keys: Sequence[str],
    slice_by: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add an exclusive prefix sum, partitioned by `keys`, for each expression in `sum_exprs`.

    Rows within a key are ordered by `slice_by`, then by `order`. Only per-slice totals are combined
    across slices, so heavily skewed keys are safe. `df` is scanned twice.
    """

    def exclusive_sum(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    slice_keys = [*keys, *slice_by]
    slice_totals = df.groupBy(*slice_keys).agg(
        *(F.sum(sum_exprs[name]).alias(name) for name in sum_exprs)
    )
    key_window = Window.partitionBy(*keys).orderBy(*slice_by)
    slice_offsets = slice_totals.withColumns(
        {name: exclusive_sum(F.col(name), key_window) for name in sum_exprs}
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    return df.join(slice_offsets, slice_keys).withColumns(
        {
            name: F.col(name) + exclusive_sum(value, slice_window)
            for name, value in sum_exprs.items()
        }
    )


def bounded_sample(
    df: DataFrame, limit: int, strata_col: str, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of at most `limit` rows, with an equal quota per stratum.

    Rows are selected by a hash of ``doc_id``, so the sample is independent of partitioning. Rows
    with a null id or stratum are dropped. `df` is scanned twice and should be narrow. A map-side
    prefilter limits the sort to roughly twice the sample size.
    """
    df = df.dropna(subset=["doc_id", strata_col])
    strata_sizes = df.groupBy(strata_col).agg(F.count("*").alias("_size"))
    # The sample can contain at most `limit` strata, which bounds the broadcast size.
    strata_sizes = materialize(
        strata_sizes.orderBy(F.desc("_size"), strata_col).limit(limit)
    )
    quota = max(limit // max(strata_sizes.count(), 1), 1)
    uniform_hash = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    candidates = df.join(F.broadcast(strata_sizes), strata_col).filter(
        uniform_hash * F.col("_size") <= 2 * quota + 64
    )
    row_number = F.row_number().over(
        Window.partitionBy(strata_col).orderBy(uniform_hash, *df.columns)
    )
    sampled = (
        candidates.distinct()
        .withColumn("_place", row_number)
        .filter(F.col("_place") <= quota)
    )
    return sampled.select(*df.columns)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` rows with the highest positive ``count``, without splitting ties.

    The cutoff comes from a histogram of at most about 1,000 bins, so no distributed sort is needed
    and only the selected rows are collected to the driver. `counts` is scanned twice.
    """
    bin_expr = F.floor(F.log2("count") * 16)
    min_bin, num_rows = math.inf, 0
    for bin_id, bin_size in sorted(
        counts.groupBy(bin_expr).count().collect(), reverse=True
    ):
        num_rows += bin_size
        if num_rows > limit:
            break
        min_bin = bin_id
    return counts.filter(bin_expr >= min_bin).toArrow()


def quality_labels(labels: DataFrame) -> DataFrame:
    """Aggregate labels to one row per labelled document, with columns ``doc_id`` and ``good``.

    Rows with a null id or quality are ignored. ``good`` is true if all of a document's labels are 1.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("quality") == 1).alias("good")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.bool_and("good").alias("good"))
