"""Predict whether users who did not activate on their first day will do so within four weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import is_event_type
from seekerlens.functions.times import DAY, MINUTE
from seekerlens.models.features import (
    channel_flags,
    counts_by_type,
    log1p_features,
    binary_features,
    align_to_first_event,
)
from seekerlens.models.training import (
    Model,
    feature_array,
    fit,
    is_holdout,
    predict_probability,
)
from seekerlens.plans.lineage import materialize
from seekerlens.plans.rollup import Measure, any_event, aggregate_per_user
from seekerlens.vocabulary import JOB_APPLY, PROFILE_COMPLETE

FEATURE_WINDOW = DAY
HORIZON = 28 * DAY


def train_activation_model(events: DataFrame, model_path: str) -> DataFrame:
    """Train on users observed for the full four-week horizon, save the model, and score them."""
    examples = materialize(
        _build_activation_features(events).filter(F.col("observed") >= HORIZON)
    )
    model = fit(
        examples.filter(~is_holdout()), F.col("activated_later"), "binomial", model_path
    )
    return predict_probability(model, examples, "activation_probability").select(
        "user_id", is_holdout(), "activated_later", "activation_probability"
    )


def score_activation(events: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to unactivated users past their first day but within the horizon."""
    is_eligible = F.col("observed").between(FEATURE_WINDOW, HORIZON - 1) & (
        F.col("activated_later") == 0
    )
    users = _build_activation_features(events).filter(is_eligible)
    scored = predict_probability(
        Model.load(model_path), users, "activation_probability"
    )
    return scored.select("user_id", "activation_probability")


def _build_activation_features(events: DataFrame) -> DataFrame:
    age = F.col("age")
    in_feature_window = age < FEATURE_WINDOW
    in_horizon = age < HORIZON
    counts = counts_by_type(in_feature_window)
    channels = channel_flags(in_feature_window)
    duration = Measure("minutes_stayed", F.max, F.when(in_feature_window, age / MINUTE))
    users = aggregate_per_user(
        align_to_first_event(events),
        [
            *counts,
            *channels,
            duration,
            Measure("observed", F.max, "observed"),
            any_event("profiled", in_horizon & is_event_type(PROFILE_COMPLETE)),
            any_event("applied", in_horizon & is_event_type(JOB_APPLY)),
        ],
    )
    not_activated_early = (F.col(f"n_{PROFILE_COMPLETE}") == 0) | (
        F.col(f"n_{JOB_APPLY}") == 0
    )
    return users.filter(not_activated_early).select(
        "user_id",
        "observed",
        (F.col("profiled") * F.col("applied")).alias("activated_later"),
        feature_array(
            [
                *log1p_features([*counts, duration]),
                *binary_features([*counts, *channels]),
            ]
        ),
    )
