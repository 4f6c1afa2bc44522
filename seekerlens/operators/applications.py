"""Applications tied to their jobs and answers, and how each recruiter responds to them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import first_match, is_event_type
from seekerlens.functions.rounding import ratio
from seekerlens.functions.times import DAY, HOUR, add_seconds, seconds_between
from seekerlens.operators.staging import extract_with_latest_time
from seekerlens.plans.joins import salted_join
from seekerlens.plans.lineage import materialize
from seekerlens.plans.ordering import SUM, with_running_aggregate
from seekerlens.vocabulary import INTERVIEW_INVITE, JOB_APPLY

STATUSES = ("answered", "ghosted", "waiting")
GHOSTED_AFTER_HOURS = 168

# The waits within which answers are counted apart.
ANSWER_HOURS = {"answered_72h": 72, "answered_7d": 168}


def job_events(
    events: DataFrame, links: DataFrame, types: Sequence[str]
) -> tuple[DataFrame, Column]:
    """The timed events of some `types` with their `job_id`, and the time of the log's last event.

    `links` holds `event_id` and `job_id`. Of several jobs the smallest counts; an event without any
    is left out. Both sides are stored first, which lets Spark split an id that very many share.
    """
    extract, now = extract_with_latest_time(events, types, ["event_id", "user_id"])
    jobs = (
        links.dropna(subset="job_id")
        .groupBy("event_id")
        .agg(F.min("job_id").alias("job_id"))
    )
    return (
        materialize(extract.join(materialize(jobs), "event_id").drop("event_id")),
        now,
    )


def applications(events: DataFrame, links: DataFrame, postings: DataFrame) -> DataFrame:
    """One row per user and job applied to, with the first invite after the first application.

    Its `status` is ``answered``, else ``ghosted`` after a week without one, else ``waiting``.
    """
    linked, now = job_events(events, links, [JOB_APPLY, INTERVIEW_INVITE])
    pair = ["user_id", "job_id"]
    applied = linked.filter(is_event_type(JOB_APPLY)).groupBy(*pair)
    invites = linked.filter(is_event_type(INTERVIEW_INVITE))
    answer = F.when(F.col("created_at") > F.col("applied_at"), F.col("created_at"))
    outcomes = [
        (F.col("answered_at").isNotNull(), "answered"),
        (add_seconds("applied_at", GHOSTED_AFTER_HOURS * HOUR) <= now, "ghosted"),
    ]
    return (
        applied.agg(F.min("created_at").alias("applied_at"))
        .join(invites, pair, "left")
        .groupBy(*pair, "applied_at")
        .agg(F.min(answer).alias("answered_at"))
        .join(postings.select("job_id", "recruiter_id"), "job_id", "left")
        .select(
            *pair,
            "recruiter_id",
            "applied_at",
            "answered_at",
            seconds_between("applied_at", "answered_at").alias("wait_seconds"),
            first_match(outcomes, "waiting").alias("status"),
        )
    )


def recruiter_response_scores(applied: DataFrame, postings: DataFrame) -> DataFrame:
    """Per recruiter with a posting: `applications` by status, answer rate and hours to answer.

    `applied` is read twice, so it should be a stored table.
    """
    wait = F.col("wait_seconds")
    counts = {
        "applications": F.count("*"),
        **{name: F.count_if(F.col("status") == name) for name in STATUSES},
        **{
            name: F.count_if(wait <= hours * HOUR)
            for name, hours in ANSWER_HOURS.items()
        },
    }
    applied = applied.dropna(subset="recruiter_id")
    totals = applied.groupBy("recruiter_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum(wait).alias("waited"),
    )
    return (
        postings.dropna(subset="recruiter_id")
        .groupBy("recruiter_id")
        .agg(F.count("*").alias("postings"))
        .join(totals, "recruiter_id", "left")
        .join(_median_response_times(applied), "recruiter_id", "left")
        .fillna(0, list(counts))
        .select(
            "recruiter_id",
            "postings",
            *counts,
            ratio("answered", "applications", 3).alias("response_rate"),
            ratio("waited", F.col("answered") * HOUR, 1).alias("avg_hours_to_answer"),
            "median_hours_to_answer",
        )
    )


def _median_response_times(applied: DataFrame) -> DataFrame:
    """The exact median, from running counts of the distinct waits, a day of waiting at a time."""
    wait = F.col("wait_seconds")
    waits = materialize(
        applied.filter(wait.isNotNull()).groupBy("recruiter_id", wait).count()
    )
    sizes = waits.groupBy("recruiter_id").agg(
        F.sum("count").alias("all"), F.count("*").alias("rows")
    )
    counted = with_running_aggregate(
        salted_join(waits, sizes, "recruiter_id", "rows").withColumn(
            "day", F.floor(wait / DAY)
        ),
        "so_far",
        SUM,
        F.col("count"),
        keys=["recruiter_id"],
        slice_by="day",
        order=[wait],
    )
    lower = F.min(F.when(2 * F.col("so_far") >= F.col("all"), wait))
    upper = F.min(F.when(2 * F.col("so_far") > F.col("all"), wait))
    median = ratio(lower + upper, 2 * HOUR, 1).alias("median_hours_to_answer")
    return counted.groupBy("recruiter_id").agg(median)
