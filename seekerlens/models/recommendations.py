"""Open jobs to recommend, from what each user has viewed, saved and applied to.

    score(user, job) = share of the user's interest in the job's category
                       * share of that category's coming attention that the job will draw

Interest fades with time. A job's draw is the users it has attracted per day on offer, times the
days that it stays open. Jobs are ranked once per category, and a user meets only the head of each
list, so users are never paired with all jobs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.functions.times import DAY, add_seconds, seconds_between
from seekerlens.operators.applications import job_events
from seekerlens.plans.lineage import materialize
from seekerlens.plans.ordering import with_row_number
from seekerlens.vocabulary import JOB_APPLY, JOB_SAVE, JOB_VIEW

INTEREST_HALF_LIFE_DAYS = 30
HORIZON_DAYS = 28

# A job's rate of users per day starts out as its category's, with the weight of so many days.
PRIOR_DAYS = 3

# The list of all open jobs, which fills up what a user's categories cannot. Categories are
# lower-cased, so none can equal it.
_ALL_CATEGORY = "All"


def recommend_jobs(
    events: DataFrame,
    links: DataFrame,
    postings: DataFrame,
    before_now: timedelta = timedelta(0),
    count: int = 10,
) -> DataFrame:
    """``user_id, position, job_id``: the `count` best open, untouched jobs per user with a touch.

    Everything is as of the cutoff, `before_now` ahead of the log's last event; nothing later is
    used. A user gets fewer rows only if fewer such jobs exist.
    """
    linked, now = job_events(events, links, [JOB_VIEW, JOB_SAVE, JOB_APPLY])
    cutoff = add_seconds(now, -int(before_now.total_seconds()))
    jobs = postings.withColumn("category", F.lower(F.coalesce("category", F.lit(""))))
    touches = materialize(
        linked.withColumn("days_ago", seconds_between("created_at", cutoff) / DAY)
        .filter(F.col("days_ago") >= 0)
        .groupBy("user_id", "job_id")
        .agg(F.min("days_ago").alias("days_ago"))
        .join(
            jobs.select("job_id", "category", _is_open(cutoff).alias("is_open")),
            "job_id",
        )
    )
    lists = _rank_jobs_by_category(jobs.filter(_is_open(cutoff)), touches, cutoff)
    # Going as far down a list as the user has touched jobs on it leaves `count` new ones.
    heads = F.explode(F.sequence(F.lit(1), F.col("touched") + count))
    best_first = Window.partitionBy("user_id").orderBy(
        F.desc("score"), F.desc("draw"), "job_id"
    )
    return (
        _compute_user_interests(touches)
        .withColumn("place", heads)
        .join(lists, ["category", "place"])
        .groupBy("user_id", "job_id")
        .agg(
            F.max(F.col("interest") * F.col("share")).alias("score"),
            F.max("draw").alias("draw"),
        )
        .join(touches, ["user_id", "job_id"], "left_anti")
        .select("user_id", F.row_number().over(best_first).alias("position"), "job_id")
        .filter(F.col("position") <= count)
    )


def _is_open(cutoff: Column) -> Column:
    return (F.col("posted_at") <= cutoff) & F.coalesce(
        F.col("closes_at") > cutoff, F.lit(True)
    )


def _explode_with_all_category(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "category", F.explode(F.array("category", F.lit(_ALL_CATEGORY)))
    )


def _compute_user_interests(touches: DataFrame) -> DataFrame:
    """Per user and list: their `interest`, and how many of its jobs they have `touched`."""
    weight = 1 / (1 + F.col("days_ago") / INTEREST_HALF_LIFE_DAYS)
    faded = F.when(F.col("category") != _ALL_CATEGORY, weight)
    return (
        _explode_with_all_category(touches)
        .groupBy("user_id", "category")
        .agg(F.sum(faded).alias("interest"), F.count_if("is_open").alias("touched"))
    )


def _rank_jobs_by_category(
    open_jobs: DataFrame, touches: DataFrame, cutoff: Column
) -> DataFrame:
    """Each open job's `draw`, and its `place` and `share` on each of its two lists."""
    observed = touches.agg(F.max("days_ago")).scalar()
    exposed = open_jobs.join(
        touches.groupBy("job_id").count(), "job_id", "left"
    ).select(
        "job_id",
        "category",
        F.coalesce("count", F.lit(0)).alias("users"),
        F.least(seconds_between("posted_at", cutoff) / DAY, observed).alias("days"),
        F.least(seconds_between(cutoff, "closes_at") / DAY, F.lit(HORIZON_DAYS)).alias(
            "days_left"
        ),
    )
    usual = (F.sum("users") + 1) / (F.sum(F.ceil("days")) + 1)
    rate = (F.col("users") + PRIOR_DAYS * F.col("usual")) / (F.col("days") + PRIOR_DAYS)
    listed = _explode_with_all_category(
        exposed.join(
            exposed.groupBy("category").agg(usual.alias("usual")), "category"
        ).select("job_id", "category", (rate * (F.col("days_left") + 1)).alias("draw"))
    )
    ranked = with_row_number(
        listed, "place", [F.desc("draw"), "job_id"], keys=["category"]
    )
    totals = ranked.groupBy("category").agg(F.sum("draw").alias("total"))
    return ranked.join(totals, "category").withColumn(
        "share", F.col("draw") / F.col("total")
    )
