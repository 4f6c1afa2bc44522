"""Forecast each user's twelve-week lifetime value (LTV) from their first week of activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import is_event_type
from seekerlens.functions.times import DAY, WEEK
from seekerlens.models.features import (
    channel_flags,
    counts_by_type,
    log1p_features,
    binary_features,
    align_to_first_event,
)
from seekerlens.models.training import Model, feature_array, fit, is_holdout, predict
from seekerlens.plans.lineage import materialize
from seekerlens.plans.rollup import Measure, event_count, aggregate_per_user
from seekerlens.rules import DEFAULT_RULES, Prices, Rules
from seekerlens.vocabulary import INTERVIEW_INVITE, JOB_APPLY, PROFILE_COMPLETE

FEATURE_WINDOW = WEEK
HORIZON = 12 * WEEK

_LTV_EVENT_TYPES = (INTERVIEW_INVITE, JOB_APPLY, PROFILE_COMPLETE)


def train_value_model(
    events: DataFrame, model_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on users observed for at least twelve weeks, save the model, and score those users.

    The target is the growth in ln(1 + value), so that a few outliers do not dominate training.
    """
    examples = materialize(
        _build_ltv_features(events, rules).filter(F.col("observed") >= HORIZON)
    )
    log_growth = F.log1p("ltv_84d") - F.log1p("ltv_7d")
    model = fit(examples.filter(~is_holdout()), log_growth, "gaussian", model_path)
    return _forecast(model, examples).select(
        "user_id", is_holdout(), "ltv_7d", "ltv_84d", "predicted_ltv"
    )


def score_value(
    events: DataFrame, model_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply a saved model to users observed for at least one week but less than twelve."""
    users = _build_ltv_features(events, rules).filter(
        F.col("observed").between(FEATURE_WINDOW, HORIZON - 1)
    )
    return _forecast(Model.load(model_path), users).select(
        "user_id", "ltv_7d", "predicted_ltv"
    )


def _forecast(model: Model | None, users: DataFrame) -> DataFrame:
    projected_ltv = F.expm1(F.log1p("ltv_7d") + F.col("growth"))
    scored = predict(model, users, "growth", default=0.0)
    return scored.withColumn("predicted_ltv", F.greatest(projected_ltv, "ltv_7d"))


def _build_ltv_features(events: DataFrame, rules: Rules) -> DataFrame:
    age = F.col("age")
    in_window = age < FEATURE_WINDOW
    in_horizon = age < HORIZON
    counts = [
        *counts_by_type(in_window),
        event_count("n_after_first_day", in_window & (age >= DAY)),
    ]
    channels = channel_flags(in_window)
    users = aggregate_per_user(
        align_to_first_event(events),
        [
            *counts,
            *channels,
            *(
                event_count(f"all_{kind}", in_horizon & is_event_type(kind))
                for kind in _LTV_EVENT_TYPES
            ),
            Measure("days_stayed", F.max, F.when(in_window, age / DAY)),
            Measure("observed", F.max, "observed"),
        ],
    ).withColumns(
        {
            "ltv_7d": _compute_ltv("n", rules.prices),
            "ltv_84d": _compute_ltv("all", rules.prices),
        }
    )
    activity_features = [
        *log1p_features(counts),
        *binary_features([*counts, *channels]),
    ]
    features = [F.log1p("ltv_7d"), F.col("days_stayed"), *activity_features]
    return users.select(
        "user_id", "observed", "ltv_7d", "ltv_84d", feature_array(features)
    )


def _compute_ltv(prefix: str, prices: Prices) -> Column:
    invites, applications, profiles = (
        F.col(f"{prefix}_{kind}") for kind in _LTV_EVENT_TYPES
    )
    return prices.value(
        F.sign(invites), applications, F.sign(applications) * F.sign(profiles)
    )
