"""Per-user metrics: activity, recency, lifecycle status, scores and engagement."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens import vocabulary as v
from seekerlens.functions.labels import first_match, flag, is_set, is_event_type
from seekerlens.functions.rounding import ratio
from seekerlens.functions.times import (
    DAY,
    timestamp_literal,
    month_label,
    seconds_between,
    utc_date,
)
from seekerlens.plans.lineage import materialize
from seekerlens.plans.rollup import (
    FIRST_SEEN,
    LAST_ACTIVE,
    Measure,
    any_event,
    event_count,
    aggregate_per_user,
)
from seekerlens.rules import DEFAULT_RULES, Rules

_DERIVED_COLUMNS = (
    "days_since_active",
    "days_since_signup",
    "is_activated",
    "is_ghosted",
    "is_churned",
    "relevance_score",
    "engagement_segment",
    "recruiter_response_rate",
)


@cache
def activity_measures() -> tuple[Measure, ...]:
    """Return the per-user measures. Duplicates and events without a timestamp are counted."""
    is_application = is_event_type(v.JOB_APPLY)
    return (
        any_event("did_profile", is_event_type(v.PROFILE_COMPLETE)),
        any_event("did_apply", is_application),
        any_event("got_invite", is_event_type(v.INTERVIEW_INVITE)),
        any_event("was_ghosted", is_event_type(v.GHOSTED_BY_RECRUITER)),
        any_event("saw_irrelevant", is_event_type(v.IRRELEVANT_JOB_SHOWN)),
        event_count("job_views", is_event_type(v.JOB_VIEW)),
        event_count("job_applies", is_application),
        event_count("total_events"),
        FIRST_SEEN,
        LAST_ACTIVE,
    )


def user_activity(
    events: DataFrame, dimensions: Sequence[str] = v.DIMENSIONS
) -> DataFrame:
    """Aggregate each user's dimensions, event flags and counts, and first and last timestamps."""
    return aggregate_per_user(events, activity_measures(), dimensions)


def latest_activity(activity: DataFrame) -> Column:
    """Return the latest timestamp across all users, used as "now" to keep reruns deterministic."""
    return activity.agg(F.max("last_active_at")).scalar()


def user_recency(activity: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add the days from each user's last and first event to `as_of`, rounded to one decimal.

    `as_of` defaults to `latest_activity`, which scans `activity` a second time.
    """
    return (
        activity.withColumn(
            "_now", latest_activity(activity) if as_of is None else as_of
        )
        .withColumns(
            {
                "days_since_active": ratio(
                    seconds_between("last_active_at", "_now"), DAY, 1
                ),
                "days_since_signup": ratio(
                    seconds_between("first_seen_at", "_now"), DAY, 1
                ),
            }
        )
        .drop("_now")
    )


def outcome_flags() -> dict[str, Column]:
    """Build `is_activated` (applied, profile completed) and `is_ghosted` (applied, no invite)."""
    applied = F.col("did_apply")
    return {
        "is_activated": applied * F.col("did_profile"),
        "is_ghosted": applied * (1 - F.col("got_invite")),
    }


def user_lifecycle(recency: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the outcome flags and `is_churned`, which is based on the rounded day counts."""
    churned = flag(rules.churn.old_enough() & rules.churn.idle())
    return recency.withColumns({**outcome_flags(), "is_churned": churned})


def user_scores(activity: DataFrame) -> DataFrame:
    """Add `relevance_score` (applications per job shown) and `recruiter_response_rate`.

    Irrelevant jobs and invites are 0/1 flags rather than counts, and neither score is capped.
    """
    jobs_shown = F.col("job_views") + F.col("saw_irrelevant")
    return activity.withColumns(
        {
            "relevance_score": ratio("job_applies", jobs_shown, 3),
            "recruiter_response_rate": ratio("got_invite", "job_applies", 3),
        }
    )


def engagement_segments(activity: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `engagement_segment` (high, medium or low) based on the event count."""
    return activity.withColumn(
        "engagement_segment", rules.engagement.segment("total_events")
    )


def summarize_activity(
    activity: DataFrame, rules: Rules = DEFAULT_RULES, as_of: Column | None = None
) -> DataFrame:
    """Add recency relative to `as_of`, lifecycle flags, scores and segment to `activity`."""
    return (
        user_recency(activity, as_of)
        .transform(user_lifecycle, rules)
        .transform(user_scores)
        .transform(engagement_segments, rules)
        .select(*activity.columns, *_DERIVED_COLUMNS)
    )


def user_summary(
    events: DataFrame,
    rules: Rules = DEFAULT_RULES,
    dimensions: Sequence[str] = v.DIMENSIONS,
) -> DataFrame:
    """Build the full per-user summary as of the latest event.

    The events are scanned once, eagerly. Pass empty `dimensions` to avoid a shuffle when neither
    device nor source is needed.
    """
    return summarize_activity(materialize(user_activity(events, dimensions)), rules)


def user_lifecycle_as_of(
    events: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute point-in-time recency and lifecycle flags. A naive `as_of` is treated as UTC."""
    cutoff = timestamp_literal(as_of)
    # The month predicate enables partition pruning on a published table.
    cutoff_month = month_label(utc_date(cutoff))
    within_cutoff = (F.col("created_at") <= cutoff) & (
        F.col("event_month") <= cutoff_month
    )
    activity = user_activity(events.filter(within_cutoff), dimensions=())
    return user_lifecycle(user_recency(activity, cutoff), rules).select(
        "user_id",
        "days_since_signup",
        "days_since_active",
        "is_activated",
        "is_ghosted",
        "is_churned",
    )


def behavior_group() -> Column:
    """Classify a user by whether they applied, activated and received an interview invite."""
    # The four groups are ordered from least to most successful.
    return first_match(
        [
            (~is_set("did_apply"), "Never Applied"),
            (~is_set("did_profile"), "Applied but Not Activated"),
            (~is_set("got_invite"), "Activated but Ghosted"),
        ],
        "Activated & Responded",
    ).alias("behavior_group")


def behavior_groups(activity: DataFrame) -> DataFrame:
    """Return each user's `behavior_group`."""
    return activity.select("user_id", behavior_group())
