"""Outreach lists for application follow-ups, first-week nudges and re-engagement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens import vocabulary as v
from seekerlens.functions.labels import first_match, is_set, is_event_type
from seekerlens.functions.times import HOUR, add_seconds, utc_date
from seekerlens.operators.staging import extract_with_latest_time
from seekerlens.operators.users import activity_measures, outcome_flags, user_recency
from seekerlens.operators.value import VALUE, with_value
from seekerlens.plans.lineage import materialize
from seekerlens.plans.ordering import MIN, with_row_number, with_running_aggregate
from seekerlens.plans.rollup import any_event, aggregate_per_user
from seekerlens.rules import DEFAULT_RULES, Rules

# Hours without an invite after which each follow-up is due.
FOLLOW_UP_HOURS = {"due_72h": 72, "due_7d": 168}


def application_followups(events: DataFrame) -> DataFrame:
    """Return each application with the user's next invite time and a due flag per follow-up.

    Invites have no application ID, so one invite can match several applications. An invite exactly
    at the deadline counts as on time.
    """
    entries, now = extract_with_latest_time(
        events, [v.JOB_APPLY, v.INTERVIEW_INVITE], ["user_id"]
    )
    is_invite = is_event_type(v.INTERVIEW_INVITE)
    # Sort by time descending with applications first on ties, so a same-second invite is not matched.
    with_next_invite = with_running_aggregate(
        entries.withColumn("event_date", utc_date("created_at")),
        "next_invite_at",
        MIN,
        F.when(is_invite, F.col("created_at")),
        keys=["user_id"],
        slice_by="event_date",
        order=[F.desc("created_at"), is_invite],
    )
    invite_at = F.col("next_invite_at")
    due_flags = []
    for name, hours in FOLLOW_UP_HOURS.items():
        due_at = add_seconds("created_at", hours * HOUR)
        due_flags.append(
            (
                (due_at <= F.col("now")) & (invite_at.isNull() | (invite_at > due_at))
            ).alias(name)
        )
    return (
        with_next_invite.filter(~is_invite)
        .withColumn("now", now)
        .select(
            "user_id", F.col("created_at").alias("applied_at"), invite_at, *due_flags
        )
    )


def first_week_nudge_list(events: DataFrame, days: int = 7) -> DataFrame:
    """Return non-activated users who signed up under `days` ago, with their first missing step."""
    step_flags = [
        any_event("did_signup", is_event_type(v.SIGNUP)),
        any_event("did_search", is_event_type(v.JOB_SEARCH)),
    ]
    onboarding_steps = {
        v.SIGNUP: "did_signup",
        v.PROFILE_COMPLETE: "did_profile",
        v.JOB_SEARCH: "did_search",
        v.JOB_APPLY: "did_apply",
    }
    next_step = first_match(
        (~is_set(flag_col), step) for step, flag_col in onboarding_steps.items()
    )
    activity = materialize(
        aggregate_per_user(events, [*activity_measures(), *step_flags], v.DIMENSIONS)
    )
    return (
        user_recency(activity)
        .withColumns(outcome_flags())
        .filter((F.col("days_since_signup") < days) & ~is_set("is_activated"))
        .select(
            "user_id", *v.DIMENSIONS, "days_since_signup", next_step.alias("next_step")
        )
    )


def reengagement_list(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all idle ghosted users, ranked by highest lifetime value and then by recency."""
    idle_users = with_value(
        users.filter(is_set("is_ghosted") & rules.churn.idle()), rules
    ).select(
        "user_id",
        "source",
        "engagement_segment",
        "job_applies",
        "days_since_active",
        "is_churned",
        VALUE,
    )
    return with_row_number(
        idle_users, "priority", order=[F.desc(VALUE), "days_since_active", "user_id"]
    )
