"""Approximate metrics from fixed-size sketches, where exact results would shuffle all users."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens import vocabulary as v
from seekerlens.functions.labels import is_event_type
from seekerlens.functions.times import week_start_date
from seekerlens.operators.conversion_time import TRANSITIONS, time_to_convert
from seekerlens.operators.funnel import funnel_filtered
from seekerlens.operators.retention import MAX_WEEK
from seekerlens.operators.staging import filter_timestamped_events

# A sketch has 2**15 entries: a standard error of 0.6%, in at most 32 KB (HLL) or 512 KB (theta).
SKETCH_BITS = 15

QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}

# The count error of a frequent-items sketch tracking m users is at most this factor * rows / m.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-partition sketches are first merged into this many groups, which bounds the number of inputs
# to the final merge.
MERGE_GROUPS = 1024


def approx_weekly_applicants(events: DataFrame) -> DataFrame:
    """Estimate each week's searchers, applicants, and users who did both or either."""
    sketches = (
        filter_timestamped_events(
            events.filter(is_event_type(v.JOB_SEARCH, v.JOB_APPLY))
        )
        .groupBy("event_week")
        .agg(
            F.theta_sketch_agg(
                F.when(is_event_type(v.JOB_SEARCH), _user_id_hash()), SKETCH_BITS
            ).alias("search"),
            F.theta_sketch_agg(
                F.when(is_event_type(v.JOB_APPLY), _user_id_hash()), SKETCH_BITS
            ).alias("apply"),
        )
    )
    estimate = F.theta_sketch_estimate
    overlap = F.least(
        estimate(F.theta_intersection("search", "apply")),
        estimate("search"),
        estimate("apply"),
    )
    return sketches.select(
        "event_week",
        overlap.alias("weekly_active_applicants"),
        estimate("search").alias("searchers"),
        estimate("apply").alias("applicants"),
        estimate(F.theta_union("search", "apply", SKETCH_BITS)).alias(
            "total_weekly_users"
        ),
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return one row per day with the exact `event_count` and an HLL sketch of `users`."""
    return (
        filter_timestamped_events(events)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(_user_id_hash(), SKETCH_BITS).alias("users"),
        )
    )


def rolling_active_users(
    daily_sketches: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate trailing n-day active users (``users_<n>d``) from `daily_user_sketches`."""
    spans = sorted(spans)
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < span, F.col("users"))))
        for span in spans
    ]
    # Estimation errors are independent, so enforce that longer spans never report fewer users.
    monotonic_estimates = (
        F.greatest(F.lit(1), *estimates[:count]).alias(f"users_{span}d")
        for count, span in enumerate(spans, start=1)
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(spans[-1] - 1)))
        )
        .groupBy(F.date_add("event_date", age).alias("event_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("event_count"))).alias("event_count"),
            *monotonic_estimates,
        )
        .filter(F.col("event_count").isNotNull())
    )


def weekly_user_sketches(events: DataFrame) -> DataFrame:
    """Return one row per Monday-to-Sunday week with a theta sketch of `users`."""
    return (
        filter_timestamped_events(events)
        .groupBy(week_start_date("event_date").alias("week_start"))
        .agg(F.theta_sketch_agg(_user_id_hash(), SKETCH_BITS).alias("users"))
    )


def weekly_return_rates(
    weekly_sketches: DataFrame, max_week: int = MAX_WEEK
) -> DataFrame:
    """Estimate how many of each week's users return n weeks later, from `weekly_user_sketches`."""
    later_sketches = weekly_sketches.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(1), F.lit(max_week)))
    ).select(
        F.date_sub("week_start", 7 * F.col("weeks_later")).alias("week_start"),
        "weeks_later",
        F.col("users").alias("later_users"),
    )
    base_users = F.theta_sketch_estimate("users")
    returned_users = F.least(
        F.theta_sketch_estimate(F.theta_intersection("users", "later_users")),
        base_users,
    )
    return (
        weekly_sketches.join(later_sketches, "week_start")
        .select(
            "week_start",
            "weeks_later",
            base_users.alias("base_users"),
            returned_users.alias("returned_users"),
        )
        .withColumn(
            "return_rate_pct", 100 * F.col("returned_users") / F.col("base_users")
        )
    )


def approx_time_to_convert_quantiles(
    first_touch: DataFrame,
    by: str = "device",
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of positive conversion times, grouped by transition and `by`.

    Each estimate is an observed duration with a relative rank error of at most `rank_error`.
    """
    estimates = F.percentile_approx(
        "gap", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        time_to_convert(first_touch, key=by)
        .unpivot(by, [step.column for step in TRANSITIONS], "transition", "gap")
        .filter(F.col("gap") > 0)
        .groupBy("transition", by)
        .agg(
            F.count("*").alias("users"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_heavy_users(
    events: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find all heavy hitters with at least `min_share` of the events, in one pass and fixed memory.

    The count error is at most `error` times the total event count, so users within twice that
    margin of the threshold may appear as false positives.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError(
            "The error must be positive and less than half of the minimum share."
        )
    max_candidates = math.ceil(1 / (min_share - 2 * error))
    max_items_tracked = max(math.ceil(_FREQUENT_ITEMS_ERROR / error), max_candidates)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("user_id"), F.lit(max_items_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("merged"), F.lit(max_candidates)
    )
    # Group by a constant so empty input yields no rows; a global merge would have no sketch.
    return (
        events.select("user_id", (F.spark_partition_id() % MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("events"))
        .groupBy(F.lit("all"))
        .agg(merged.alias("merged"), F.sum("events").alias("all_events"))
        .withColumn("top", top_k)
        .select(F.inline("top").alias("user_id", "estimated_events"), "all_events")
        .filter(F.col("estimated_events") >= (min_share - error) * F.col("all_events"))
    )


def approx_funnel_preview(events: DataFrame, sampling_factor: int = 10) -> DataFrame:
    """Estimate the funnel from a deterministic hash sample of 1 in `sampling_factor` users."""
    sample = events.filter(F.pmod(_user_id_hash(), F.lit(sampling_factor)) == 0)
    sampled_users = F.coalesce("users_reached", F.lit(0))
    return funnel_filtered(sample).select(
        "step_num",
        "step_name",
        sampled_users.alias("sampled_users"),
        (sampling_factor * sampled_users).alias("estimated_users"),
    )


def _user_id_hash() -> Column:
    """Hash the user ID, because sketches ignore empty strings, which are valid IDs here."""
    return F.xxhash64("user_id")
