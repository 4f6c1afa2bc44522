-- uses: user_activity
SELECT *, round(1e3 * job_applies / nullif(job_views + saw_irrelevant, 0)) / 1e3 AS relevance_score,
    round(1e3 * got_invite / nullif(job_applies, 0)) / 1e3 AS recruiter_response_rate
FROM user_activity
