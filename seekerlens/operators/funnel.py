"""Strict-order funnel: each step's first occurrence must follow that of the previous step.

Only first occurrences are compared, using strict inequality. Steps in the same second do not
convert, repeating an out-of-order step has no effect, and the conversion window is unlimited.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.functions.labels import bucketize, flag, is_event_type
from seekerlens.functions.rounding import pct
from seekerlens.functions.times import utc_date, week_label
from seekerlens.plans.ordering import with_row_number
from seekerlens.plans.rollup import (
    FIRST_SEEN,
    Measure,
    first_event_time,
    aggregate_per_user,
)
from seekerlens.vocabulary import DIMENSIONS, FUNNEL_STEPS

# Wildcard filter value that matches all users. Staged values are lower-case, so it cannot collide.
ANY_VALUE = "All"

# Inclusive lower bound of each label, as a drop-off percentage.
SEVERITY_THRESHOLDS = {"total": 100, "high": 50, "medium": 25}
WATERFALL_THRESHOLDS = {"high": 40, "medium": 20}


def step_time_measures(steps: Sequence[str] = FUNNEL_STEPS) -> list[Measure]:
    """Build the ``ts_<step>`` measures holding a user's earliest timestamp for each step."""
    if not steps or len(set(steps)) < len(steps):
        raise ValueError(
            f"A funnel needs one or more steps that all differ, not {list(steps)}."
        )
    return [first_event_time(f"ts_{step}", is_event_type(step)) for step in steps]


def strict_columns(steps: Sequence[str] = FUNNEL_STEPS) -> list[str]:
    """Return the column names ``s1``, ``s2``, ... of the strict step completion flags."""
    return [f"s{step_num}" for step_num in range(1, len(steps) + 1)]


def funnel_first_touch(
    events: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return one row per user with their dimensions and earliest timestamp for each step."""
    return aggregate_per_user(events, step_time_measures(steps), dimensions)


def with_progress(
    first_touch: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Add the `funnel_step_order` and `funnel_strict` flags, derived from the step timestamps."""
    return first_touch.withColumns(_step_order_flags(steps)).withColumns(
        _strict_step_flags(steps)
    )


def funnel_step_order(
    first_touch: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Return per-user ``reached_<step>`` flags, set if the step followed the previous step."""
    flags = _step_order_flags(steps)
    return first_touch.withColumns(flags).select("user_id", *flags)


def funnel_strict(
    step_order: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Return per-user ``s<k>`` flags, set if the first k steps were completed in order."""
    flags = _strict_step_flags(steps)
    return step_order.withColumns(flags).select("user_id", *flags)


def funnel_metrics(
    strict_flags: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute users reached, conversion and drop-off for each step and `by` group.

    Without grouping, empty input still yields one row per step, with null counts.
    """
    return with_conversion_rates(
        unpivot_step_totals(strict_flags.groupBy(*by).agg(*_step_totals(steps)), steps)
    )


def unpivot_step_totals(
    totals: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Unpivot the user totals ``s1``, ``s2``, ... to one row per step, preserving other columns."""
    count_cols = strict_columns(steps)
    id_cols = [name for name in totals.columns if name not in count_cols]
    rows = [
        F.struct(
            F.lit(index + 1).alias("step_num"),
            F.lit(step).alias("step_name"),
            F.col(count_cols[index]).alias("users_reached"),
            F.col(count_cols[max(index - 1, 0)]).alias("users_at_prev_step"),
        )
        for index, step in enumerate(steps)
    ]
    return totals.select(*id_cols, F.inline(F.array(*rows)))


def with_conversion_rates(step_counts: DataFrame) -> DataFrame:
    """Add conversion rate, drop-off rate and users dropped to `unpivot_step_totals` output."""
    dropped = F.col("users_at_prev_step") - F.col("users_reached")
    return step_counts.withColumns(
        {
            "conversion_rate_pct": pct("users_reached", "users_at_prev_step"),
            "drop_off_rate_pct": pct(dropped, "users_at_prev_step"),
            "users_dropped": dropped,
        }
    )


def funnel_filtered(
    events: DataFrame,
    device: str | None = None,
    source: str | None = None,
    steps: Sequence[str] = FUNNEL_STEPS,
) -> DataFrame:
    """Compute funnel metrics, optionally filtered by device and source.

    Filters apply to users, not events: all events of a matching user are included.
    """
    requested_filters = {"device": device, "source": source}
    filters = {
        name: value for name, value in requested_filters.items() if value is not None
    }
    users = funnel_first_touch(events, steps, list(filters))
    for name, value in filters.items():
        users = users.filter(F.col(name) == value)
    return funnel_metrics(with_progress(users, steps), steps)


def funnel_by_cohort(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute funnel metrics per weekly cohort, including steps completed after the cohort week."""
    users = aggregate_per_user(events, [FIRST_SEEN, *step_time_measures(steps)]).dropna(
        subset="first_seen_at"
    )
    cohorts = users.withColumn("cohort_week", week_label(utc_date("first_seen_at")))
    return funnel_metrics(with_progress(cohorts, steps), steps, by=["cohort_week"])


def funnel_by_filter(
    first_touch: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Compute funnel metrics, drop-off bands and worst step for each non-empty filter combination.

    ``<dimension>_filter`` is a value or ``All``. Users with a null value count only under ``All``.
    """
    filter_names = [f"{dimension}_filter" for dimension in dimensions]
    filter_cols = [
        F.when(F.grouping(dimension) == 1, ANY_VALUE)
        .otherwise(F.col(dimension))
        .alias(name)
        for dimension, name in zip(dimensions, filter_names)
    ]
    group_totals = (
        with_progress(first_touch, steps).groupBy(*dimensions).agg(*_step_totals(steps))
    )
    totals = group_totals.cube(*dimensions).agg(*filter_cols, *_step_totals(steps))
    metrics = with_conversion_rates(
        unpivot_step_totals(totals.drop(*dimensions).dropna(subset=filter_names), steps)
    )
    return with_worst_step(funnel_dropoff_bands(metrics), by=filter_names)


def filter_sort_order(dimensions: Sequence[str] = DIMENSIONS) -> list[Column]:
    """Return the sort keys for `funnel_by_filter`: each filter with ``All`` first, then step."""
    filters = (
        F.nullif(F.col(f"{dimension}_filter"), F.lit(ANY_VALUE))
        for dimension in dimensions
    )
    return [*filters, F.col("step_num")]


def select_filtered_funnel(
    funnels: DataFrame, device: str | None, source: str | None
) -> DataFrame:
    """Filter `funnel_by_filter` output to one device and source; None selects ``All``."""
    for name, value in (("device_filter", device), ("source_filter", source)):
        funnels = funnels.filter(F.col(name) == (ANY_VALUE if value is None else value))
    return funnels


def audience_funnels(
    events: DataFrame, members: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute funnel metrics for each audience in `members` (`audience`, `user_id`).

    Audiences with no matching users are included.
    """
    progress = with_progress(funnel_first_touch(events, steps, dimensions=()), steps)
    totals = (
        members.select("audience", "user_id")
        .distinct()
        .join(progress, "user_id", "left")
        .fillna(0, strict_columns(steps))
        .groupBy("audience")
        .agg(F.count("user_id").alias("members"), *_step_totals(steps))
    )
    return with_conversion_rates(unpivot_step_totals(totals, steps)).select(
        "audience",
        "step_num",
        "step_name",
        "members",
        "users_reached",
        "conversion_rate_pct",
    )


def funnel_dropoff_bands(metrics: DataFrame) -> DataFrame:
    """Bucket drop-off rates into `severity` (all steps) and `waterfall_band` (after step 1)."""
    rate_col = "drop_off_rate_pct"
    return metrics.withColumns(
        {
            "severity": bucketize(rate_col, SEVERITY_THRESHOLDS, "low"),
            "waterfall_band": F.when(
                F.col("step_num") > 1, bucketize(rate_col, WATERFALL_THRESHOLDS, "low")
            ),
        }
    )


def with_worst_step(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag the highest drop-off rate after step 1 as `is_worst_step`; ties go to the earliest."""
    rate = F.when(F.col("step_num") > 1, F.col("drop_off_rate_pct"))
    dropoff_window = Window.partitionBy(*by).orderBy(rate.desc_nulls_last(), "step_num")
    is_top_ranked = F.row_number().over(dropoff_window) == 1
    return metrics.withColumn("is_worst_step", is_top_ranked & rate.isNotNull())


def funnel_worst_step(metrics: DataFrame) -> DataFrame:
    """Return the step with the highest drop-off rate, or no rows for an empty funnel."""
    return with_worst_step(metrics).filter("is_worst_step").drop("is_worst_step")


def dimension_values(
    users: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each filter dimension's distinct values, numbered in ascending order, nulls first."""
    values = users.unpivot([], list(dimensions), "dimension", "value").distinct()
    numbered = with_row_number(values, "position", order=["value"], keys=["dimension"])
    return numbered.select("dimension", F.col("position").cast("int"), "value")


def _step_order_flags(steps: Sequence[str]) -> dict[str, Column]:
    times = [F.col(f"ts_{step}") for step in steps]
    conditions = [
        times[0].isNotNull(),
        *(later > earlier for earlier, later in pairwise(times)),
    ]
    return {
        f"reached_{step}": flag(condition) for step, condition in zip(steps, conditions)
    }


def _strict_step_flags(steps: Sequence[str]) -> dict[str, Column]:
    cumulative_flags = accumulate((F.col(f"reached_{step}") for step in steps), mul)
    return dict(zip(strict_columns(steps), cumulative_flags))


def _step_totals(steps: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in strict_columns(steps)]
