-- uses: timed_events
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY started_at) AS session_no,
    started_at, max(created_at) AS ended_at, count(*) AS event_count,
    count(*) FILTER (event_type = 'job_search') AS job_searches,
    count(*) FILTER (event_type = 'job_view') AS job_views,
    count(*) FILTER (event_type = 'job_apply') AS job_applies
FROM (
    SELECT *, max(created_at) FILTER (event_type = 'session_start') OVER (
        PARTITION BY user_id ORDER BY created_at
    ) AS started_at
    FROM timed_events
    WHERE event_type NOT IN ('interview_invite', 'ghosted_by_recruiter')
)
WHERE started_at IS NOT NULL
GROUP BY user_id, started_at
