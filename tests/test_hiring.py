"""Tests for applications, recruiter response scores and job recommendations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from seekerlens.operators.applications import applications, recruiter_response_scores
from seekerlens.queries import inputs
from seekerlens.queries.estimates import job_recommendations
from tests.support import (
    run_reference_sql,
    make_event,
    create_input_df,
    offset_timestamp,
    records,
    rows,
    create_staged_events_df,
)


def test_application_statuses_and_recruiter_response_scores(spark):
    event_specs = [
        ("early invite", "interview_invite", 0),
        ("early invite", "job_apply", 0),
        ("twice", "job_apply", 0),
        ("twice", "job_apply", 70),
        ("twice", "interview_invite", 72),
        ("twice", "interview_invite", 80),
        ("slow", "job_apply", 0),
        ("slow", "interview_invite", 72.1),
        ("recent", "job_apply", 0.01),
        ("anybody", "job_search", 168),
    ]
    event_records = [
        make_event(user, event_type, offset_timestamp("2024-01-01", hours=hours))
        for user, event_type, hours in event_specs
    ]
    event_jobs_df = create_input_df(
        spark, "event_jobs", ({**record, "job_id": 7} for record in event_records)
    )
    jobs = [{"job_id": 7, "recruiter_id": 1}, {"job_id": 8, "recruiter_id": 2}]
    postings_df = create_input_df(spark, "job_postings", jobs)
    applications_df = applications(
        create_staged_events_df(spark, event_records), event_jobs_df, postings_df
    )
    assert rows(applications_df, "user_id", "answered_at", "status") == [
        ("early invite", None, "ghosted"),
        ("recent", None, "waiting"),
        ("slow", datetime(2024, 1, 4, 0, 6), "answered"),
        ("twice", datetime(2024, 1, 4), "answered"),
    ]
    assert rows(recruiter_response_scores(applications_df, postings_df)) == [
        (1, 1, 4, 2, 1, 1, 1, 2, 0.5, 72.1, 72.1),
        (2, 1, 0, 0, 0, 0, 0, 0, None, None, None),
    ]


def get_interactions_and_open_jobs(spark, data_dir):
    """Return each user's job interactions up to and after the cutoff, and the jobs open then."""
    job_events = records(run_reference_sql(data_dir, "job_events"))
    cutoff = job_events[0]["now"] - timedelta(weeks=4)
    postings = records(inputs.table(spark, data_dir, "job_postings"))
    postings_by_id = {job["job_id"]: job for job in postings}
    train_jobs = defaultdict(set)
    holdout_jobs = defaultdict(set)
    for row in job_events:
        if (
            row["event_type"] in ("job_view", "job_save", "job_apply")
            and row["job_id"] in postings_by_id
        ):
            (train_jobs if row["created_at"] <= cutoff else holdout_jobs)[
                row["user_id"]
            ].add(row["job_id"])
    open_jobs = {
        job_id
        for job_id, job in postings_by_id.items()
        if (job["posted_at"] or datetime.max)
        <= cutoff
        < (job["closes_at"] or datetime.max)
    }
    return train_jobs, holdout_jobs, open_jobs


@pytest.mark.parametrize("data", ["awkward_dir", "large_sample_dir"])
def test_recommends_ten_unseen_open_jobs_and_beats_popularity_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    train_jobs, holdout_jobs, open_jobs = get_interactions_and_open_jobs(
        spark, data_dir
    )
    recommended = defaultdict(list)
    for user, rank, job in rows(job_recommendations(spark, data_dir)):
        recommended[user].append(job)
        assert rank == len(recommended[user])
    assert recommended.keys() <= train_jobs.keys()

    users_per_job = Counter(job for jobs in train_jobs.values() for job in jobs)
    jobs_by_popularity = sorted(open_jobs, key=lambda job: (-users_per_job[job], job))
    hits = Counter()
    for user, seen_jobs in train_jobs.items():
        candidates = [job for job in jobs_by_popularity if job not in seen_jobs]
        assert len(set(recommended[user]) & set(candidates)) == len(recommended[user])
        assert len(recommended[user]) == min(10, len(candidates))
        for name, jobs in ("tested", candidates), ("popular", candidates[:10]):
            hits[name] += not holdout_jobs[user].isdisjoint(jobs)
        hits["model"] += not holdout_jobs[user].isdisjoint(recommended[user])
    if data == "large_sample_dir":
        assert hits["tested"] >= 100 and hits["model"] >= 2 * hits["popular"], hits
