"""Skew-safe running aggregates and row numbers that avoid sending a whole key to one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.functions.labels import ColumnOrName
from seekerlens.plans.lineage import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


class RunningAggregate(NamedTuple):
    """An aggregate and a function to merge its prior result (null if none) with a later one."""

    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))
MIN = RunningAggregate(F.min, F.least)


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg: RunningAggregate,
    value: Column,
    *,
    keys: Sequence[str],
    slice_by: str,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add a running aggregate of `value` per key, up to and including the current row.

    Equivalent to a window partitioned by `keys` alone. The `slice_by` column (e.g. the day) must
    be non-null and split each key's rows into slices that are contiguous in `order`. Only the first
    row of each slice is windowed across the key, carrying its slice's total to compute the total
    of all preceding slices.
    """
    slice_window = Window.partitionBy(*keys, slice_by).orderBy(*order)
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_slice_start = F.col("_opens_slice")
    prior_slices_frame = (
        Window.partitionBy(*keys, F.when(~is_slice_start, F.col(slice_by)))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_columns = {
        "_opens_slice": F.row_number().over(slice_window) == 1,
        "_slice_total": agg.aggregate(value).over(full_frame),
    }
    prior_total = F.when(
        is_slice_start, agg.aggregate("_slice_total").over(prior_slices_frame)
    )
    running_total = agg.merge(
        F.first("_carried").over(running_frame),
        agg.aggregate(value).over(running_frame),
    )
    return (
        df.withColumns(slice_columns)
        .withColumn("_carried", prior_total)
        .select(*df.columns, running_total.alias(name))
    )


def with_row_number(
    df: DataFrame, name: str, order: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per key, sorted by `order`, which must have no ties.

    The rows are range-partitioned, sorted and eagerly checkpointed. Only the partition sizes are
    collected to the driver, so input of any size is numbered in parallel.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    checkpointed = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    index_in_partition = F.col(name) % (1 << _ROW_BITS)
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})")[
        partition_id
    ]
    numbered = checkpointed.withColumn(name, partition_offset + index_in_partition)
    if not keys:
        return numbered
    # Wrap the keys in a struct to make the join null-safe.
    keyed = numbered.withColumn("_key", F.struct(*keys))
    key_offsets = keyed.groupBy("_key").agg((F.min(name) - 1).alias("_before"))
    row_number = (F.col(name) - F.col("_before")).alias(name)
    return keyed.join(key_offsets, "_key").select(*df.columns, row_number)
