"""Time-to-convert metrics between consecutive funnel steps."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seekerlens import vocabulary as v
from seekerlens.functions.rounding import mean_of_rounded, ratio, to_scaled_int
from seekerlens.functions.times import DAY, MINUTE, seconds_between
from seekerlens.plans.lineage import materialize

_SECONDS_PER_UNIT = {"mins": MINUTE, "days": DAY}


class Transition(NamedTuple):
    """A transition between two funnel steps, and the time unit that it is reported in."""

    name: str
    start: str
    end: str
    unit: str

    @property
    def column(self) -> str:
        return f"{self.unit}_{self.name}"


# The five transitions of the standard funnel, in order.
TRANSITIONS = (
    Transition("session_to_signup", v.SESSION_START, v.SIGNUP, "mins"),
    Transition("signup_to_profile", v.SIGNUP, v.PROFILE_COMPLETE, "mins"),
    Transition("profile_to_search", v.PROFILE_COMPLETE, v.JOB_SEARCH, "mins"),
    Transition("search_to_apply", v.JOB_SEARCH, v.JOB_APPLY, "mins"),
    Transition("apply_to_invite", v.JOB_APPLY, v.INTERVIEW_INVITE, "days"),
)


def time_to_convert(first_touch: DataFrame, key: str = "user_id") -> DataFrame:
    """Return `key` and the durations between first-touch timestamps for each user with a session.

    Durations are rounded to one decimal. Steps can be out of order, so a duration can be zero or
    negative.
    """
    durations = [
        ratio(
            seconds_between(f"ts_{step.start}", f"ts_{step.end}"),
            _SECONDS_PER_UNIT[step.unit],
            1,
        ).alias(step.column)
        for step in TRANSITIONS
    ]
    return first_touch.filter(F.col(f"ts_{v.SESSION_START}").isNotNull()).select(
        key, *durations
    )


def time_to_convert_avg(durations: DataFrame) -> DataFrame:
    """Return a single row with the mean of each transition's positive durations."""
    means = []
    for step in TRANSITIONS:
        duration = F.col(step.column)
        means.append(
            mean_of_rounded(F.when(duration > 0, duration), 1).alias(f"avg_{step.name}")
        )
    return durations.agg(*means)


def time_to_convert_trimmed(durations: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Return one row per user and transition, excluding durations above the exact `quantile`.

    Includes only transitions reported in minutes and users who signed up after their first session.
    """
    minutes = materialize(_unpivot_transition_minutes(durations))
    thresholds = (
        _trimmed_value_counts(minutes, quantile)
        .groupBy("transition")
        .agg(F.max("minutes").alias("limit"))
    )
    # Safe to broadcast: `thresholds` has one row for each of the four transitions.
    return (
        minutes.join(F.broadcast(thresholds), "transition")
        .filter(F.col("minutes") <= F.col("limit"))
        .select("user_id", "transition", "minutes")
    )


def time_to_convert_histogram(
    durations: DataFrame, bins: int = 40, quantile: float = 0.95
) -> DataFrame:
    """Count the rows of `time_to_convert_trimmed` in equal-width bins from minimum to maximum.

    A value on an edge goes to the upper bin, and the maximum to the last. Empty bins are omitted.
    """
    window = Window.partitionBy("transition")
    tenths = F.col("tenths")
    low = F.col("low")
    span = F.col("span")
    value_counts = (
        _trimmed_value_counts(_unpivot_transition_minutes(durations), quantile)
        .withColumn("tenths", to_scaled_int("minutes", 1))
        .withColumns(
            {"low": F.min(tenths).over(window), "top": F.max(tenths).over(window)}
        )
        .withColumn("span", F.col("top") - low)
    )
    bin_index = F.floor((tenths - low) * bins / F.greatest(span, F.lit(1)))
    bin_number = F.least(bin_index + 1, F.lit(bins)).cast("int")
    bin_counts = value_counts.groupBy(
        "transition", low, span, bin_number.alias("bin")
    ).agg(F.sum("users").alias("users"))
    bin_edges = [
        ratio(low * bins + span * edge_index, 10 * bins, 4).alias(name)
        for name, edge_index in (("bin_lo", F.col("bin") - 1), ("bin_hi", F.col("bin")))
    ]
    return bin_counts.select("transition", "bin", *bin_edges, "users")


def _unpivot_transition_minutes(durations: DataFrame) -> DataFrame:
    columns = [step.column for step in TRANSITIONS if step.unit == "mins"]
    return (
        durations.filter(F.col(columns[0]) > 0)
        .unpivot("user_id", columns, "transition", "minutes")
        .filter(F.col("minutes").isNotNull())
    )


def _trimmed_value_counts(minutes: DataFrame, quantile: float) -> DataFrame:
    """Count users per distinct duration, up to the interpolated quantile.

    The window runs over distinct tenths of a minute, so its partition size is bounded by the time
    span of the log regardless of the number of users.
    """
    running_window = Window.partitionBy("transition").orderBy("minutes")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_users = F.sum("users").over(running_window) - F.col("users")
    quantile_rank = (F.sum("users").over(full_window) - 1) * F.lit(
        Decimal(str(quantile))
    )
    return (
        minutes.groupBy("transition", "minutes")
        .agg(F.count("*").alias("users"))
        .withColumn("kept", preceding_users <= quantile_rank)
        .filter("kept")
        .drop("kept")
    )
