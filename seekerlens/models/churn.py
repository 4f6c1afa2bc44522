"""Predict which recently active users will churn, meaning no activity in the next 30 days."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.times import DAY, timestamp_literal, seconds_between
from seekerlens.models.features import counts_by_type, log1p_features, binary_features
from seekerlens.models.training import (
    Model,
    feature_array,
    fit,
    is_holdout,
    predict_probability,
)
from seekerlens.operators.staging import latest_event_time, filter_timestamped_events
from seekerlens.operators.users import latest_activity
from seekerlens.operators.value import VALUE, with_value
from seekerlens.plans.lineage import materialize
from seekerlens.plans.ordering import with_row_number
from seekerlens.plans.rollup import Measure, any_event, event_count, measure_aggregates
from seekerlens.rules import DEFAULT_RULES, Rules

HORIZON = 30 * DAY

# Boundaries of the lookback windows for activity features, in days before the cutoff.
_PERIOD_EDGES = (0, 3, 7, 14, 21, 30, 45, 60)


def train_churn_model(events: DataFrame, model_path: str) -> DataFrame:
    """Train on a snapshot 30 days before the latest event, save the model, and score those users.

    Later events are used only for the `went_silent` label. Holdout users are for evaluation.
    """
    examples = materialize(
        _build_churn_features(events, latest_event_time(events), [HORIZON])
    )
    model = fit(
        examples.filter(~is_holdout()), F.col("went_silent"), "binomial", model_path
    )
    return predict_probability(model, examples, "churn_probability").select(
        "user_id", is_holdout(), "went_silent", "churn_probability"
    )


def score_churn(
    events: DataFrame, model_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Apply a saved model to users active in the 30 days up to `as_of` (default: latest event)."""
    users = _build_churn_features(
        events, timestamp_literal(as_of) if as_of else latest_event_time(events)
    )
    scored = predict_probability(Model.load(model_path), users, "churn_probability")
    return scored.select("user_id", "churn_probability")


def churn_risk_list(
    events: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank users active in the last 30 days by value at risk: churn probability times value."""
    snapshots = materialize(
        _build_churn_features(events, latest_activity(users), [HORIZON, 0])
    )
    model = fit(
        snapshots.filter(F.col("lag") == HORIZON), F.col("went_silent"), "binomial"
    )
    value_at_risk = F.round(F.col("churn_probability") * F.col(VALUE), 2).alias(
        "value_at_risk"
    )
    risks = (
        predict_probability(
            model, snapshots.filter(F.col("lag") == 0), "churn_probability"
        )
        .join(with_value(users, rules), "user_id")
        .select("user_id", "is_ghosted", "churn_probability", VALUE, value_at_risk)
    )
    return with_row_number(
        risks, "priority", order=[F.desc("value_at_risk"), "user_id"]
    )


def _build_churn_features(
    events: DataFrame, as_of: Column, lags: Sequence[int] = (0,)
) -> DataFrame:
    """Build point-in-time user features at each lag, in seconds before `as_of`, in one scan."""
    seconds_ago = F.col("seconds_ago")
    is_historical = seconds_ago >= 0
    counts = [
        *counts_by_type(is_historical),
        *(
            event_count(
                f"n_to_{end}d", (seconds_ago >= start * DAY) & (seconds_ago < end * DAY)
            )
            for start, end in pairwise(_PERIOD_EDGES)
        ),
    ]
    measures = [
        *counts,
        Measure("idle", F.min, F.when(is_historical, seconds_ago)),
        Measure("tenure", F.max, F.when(is_historical, seconds_ago)),
        any_event("came_back", ~is_historical),
    ]
    users = (
        filter_timestamped_events(events)
        .withColumn("lag", F.explode(F.lit(list(lags))))
        .withColumn("seconds_ago", seconds_between("created_at", as_of) - F.col("lag"))
        .groupBy("user_id", "lag")
        .agg(*measure_aggregates(measures))
    )
    idle_days = F.col("idle") / DAY
    tenure_days = F.col("tenure") / DAY
    time_features = [
        idle_days / 7,
        *map(F.log1p, (idle_days, tenure_days, tenure_days - idle_days)),
    ]
    return users.filter(F.col("idle") < HORIZON).select(
        "user_id",
        "lag",
        (1 - F.col("came_back")).alias("went_silent"),
        feature_array(
            [*time_features, *log1p_features(counts), *binary_features(counts)]
        ),
    )
