"""Estimate how much a recruiter response would lower each ghosted applicant's churn probability.

Comparing everyone who was ever invited with the rest overstates the effect, because retained users
apply more and so receive more invites. Here the treatment is a prompt response to the first
application, and the covariates use only activity up to that application. The estimate is still
observational: it assumes that recruiters' decisions have no unobserved confounders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import is_set, is_event_type
from seekerlens.functions.times import DAY
from seekerlens.models.features import (
    channel_flags,
    counts_by_type,
    log1p_features,
    binary_features,
    align_to_reference_time,
)
from seekerlens.models.training import feature_array, fit, predict_probability
from seekerlens.operators.users import activity_measures, summarize_activity
from seekerlens.plans.lineage import materialize
from seekerlens.plans.rollup import (
    Measure,
    any_event,
    first_event_time,
    aggregate_per_user,
)
from seekerlens.rules import DEFAULT_RULES, Rules
from seekerlens.vocabulary import INTERVIEW_INVITE, JOB_APPLY

# The ridge penalty shrinks larger-scale features less. These scales leave the main treatment effect
# almost unpenalised, while the treatment-covariate interactions need strong evidence.
_OVERALL_SCALE = 10.0
_INDIVIDUAL_SCALE = 0.2


def ghosting_reply_uplift(
    events: DataFrame, answer_days: int = 14, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ghosted applicants' churn probability without and with a response, and the `uplift`.

    The model is trained on tenured applicants, who count as treated if answered within
    `answer_days`. Newer applicants are scored at the minimum tenure for churn. The estimates are
    null unless both the treatment and control groups are non-empty. The events are scanned twice:
    for each user's status and first application, and for the activity around that application.
    """
    applicants = materialize(_build_applicant_features(events, answer_days, rules))
    tenured = applicants.filter(
        rules.churn.old_enough() & F.col("answered").isNotNull()
    )
    scored = applicants.filter(is_set("is_ghosted"))
    scenarios = {"churn_if_ghosted": F.lit(0), "churn_if_answered": F.lit(1)}
    if tenured.select("answered").distinct().count() == len(scenarios):
        model = fit(
            _with_inputs(tenured, F.col("answered")), F.col("is_churned"), "binomial"
        )
        for name, treatment in scenarios.items():
            scored = predict_probability(model, _with_inputs(scored, treatment), name)
    else:
        scored = scored.withColumns(
            dict.fromkeys(scenarios, F.lit(None).cast("double"))
        )
    uplift = F.col("churn_if_ghosted") - F.col("churn_if_answered")
    return scored.select("user_id", "is_churned", *scenarios, uplift.alias("uplift"))


def _with_inputs(applicants: DataFrame, treatment: Column) -> DataFrame:
    main_effect = F.array(treatment * _OVERALL_SCALE)
    interactions = F.transform("traits", lambda x: x * treatment * _INDIVIDUAL_SCALE)
    return applicants.withColumn(
        "inputs", F.concat("traits", main_effect, interactions)
    )


def _build_applicant_features(
    events: DataFrame, answer_days: int, rules: Rules
) -> DataFrame:
    """Return all applicants with their covariates in `traits`.

    `answered` is null if none of the user's applications has a timestamp.
    """
    applied_at = first_event_time("applied_at", is_event_type(JOB_APPLY))
    activity = materialize(
        aggregate_per_user(events, [*activity_measures(), applied_at])
    )
    age = F.col("age")
    counts = counts_by_type(age < 0, without=JOB_APPLY)
    channels = channel_flags(age <= 0)
    days_to_apply = Measure("days_to_apply", F.max, -age / DAY)
    answered = any_event(
        "answered", is_event_type(INTERVIEW_INVITE) & age.between(0, answer_days * DAY)
    )
    covariates = [*counts, *channels, days_to_apply]
    histories = aggregate_per_user(
        align_to_reference_time(events, activity, applied_at.name),
        [*covariates, answered],
    )
    tenure = F.greatest("days_since_signup", F.lit(rules.churn.tenure_days))
    features = [
        F.log1p(tenure),
        *log1p_features([*counts, days_to_apply]),
        *binary_features(channels),
    ]
    return (
        summarize_activity(activity, rules)
        .filter(is_set("did_apply"))
        .join(histories, "user_id", "left")
        .fillna(0, [measure.name for measure in covariates])
        .select(
            "user_id",
            "days_since_signup",
            "is_ghosted",
            "is_churned",
            "answered",
            feature_array(features).alias("traits"),
        )
    )
