"""Funnel dropout breakdowns by device and source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens import vocabulary as v
from seekerlens.functions.labels import is_set
from seekerlens.functions.rounding import pct_within
from seekerlens.operators.funnel import strict_columns, with_progress

# Each stage covers the users who completed the first step but never the second.
DROPOUT_STAGES = {
    "signup_dropout": (v.SESSION_START, v.SIGNUP),
    "profile_dropout": (v.SIGNUP, v.PROFILE_COMPLETE),
    "apply_dropout": (v.JOB_SEARCH, v.JOB_APPLY),
}


def dropout_profiles(
    first_touch: DataFrame,
    stages: Mapping[str, tuple[str, str]] = DROPOUT_STAGES,
    dimensions: Sequence[str] = v.DIMENSIONS,
) -> DataFrame:
    """Count each stage's dropouts by device and source, with their share of the stage.

    Event order is ignored, and a user can appear in several stages.
    """
    stage_labels = [
        F.when(
            F.col(f"ts_{from_step}").isNotNull() & F.col(f"ts_{to_step}").isNull(),
            stage,
        )
        for stage, (from_step, to_step) in stages.items()
    ]
    return (
        first_touch.select(
            F.explode(F.array(*stage_labels)).alias("dropout_stage"), *dimensions
        )
        .filter(F.col("dropout_stage").isNotNull())
        .groupBy("dropout_stage", *dimensions)
        .agg(F.count("*").alias("users"))
        .withColumn("pct", pct_within("users", "dropout_stage"))
    )


def dropout_by_dimension(
    profiles: DataFrame,
    stage: str | None = None,
    dimensions: Sequence[str] = v.DIMENSIONS,
) -> DataFrame:
    """Sum dropouts per stage and non-null dimension value, optionally filtered to one `stage`."""
    if stage is not None:
        profiles = profiles.filter(F.col("dropout_stage") == stage)
    return (
        profiles.unpivot(
            ["dropout_stage", "users"], list(dimensions), "dimension", "value"
        )
        .filter(F.col("value").isNotNull())
        .groupBy("dropout_stage", "dimension", "value")
        .agg(F.sum("users").alias("users"))
    )


def survivor_dropout_mix(
    first_touch: DataFrame,
    steps: Sequence[str] = v.FUNNEL_STEPS,
    dimensions: Sequence[str] = v.DIMENSIONS,
) -> DataFrame:
    """Compare each dimension's distribution between funnel completers and entrants who drop out.

    Differing shares indicate survivorship bias: findings about completers do not generalise to all
    users.
    """
    flags = strict_columns(steps)
    entered_col, completed_col = flags[0], flags[-1]
    return (
        with_progress(first_touch, steps)
        .filter(is_set(entered_col))
        .unpivot(completed_col, list(dimensions), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(
            F.sum(completed_col).alias("survivors"),
            F.sum(1 - F.col(completed_col)).alias("dropouts"),
        )
        .withColumns(
            {
                "survivor_share_pct": pct_within("survivors", "dimension"),
                "dropout_share_pct": pct_within("dropouts", "dimension"),
            }
        )
    )
