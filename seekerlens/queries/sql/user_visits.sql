-- uses: staged_deliveries
WITH pauses AS (
    SELECT user_id, created_at, event_type,
        epoch(created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)) AS pause
    FROM staged_deliveries
    WHERE created_at IS NOT NULL AND event_type NOT IN ('interview_invite', 'ghosted_by_recruiter')
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS event_count,
    count(*) FILTER (event_type = 'job_apply') AS job_applies
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY created_at)
        AS visit
    FROM pauses
)
GROUP BY user_id, visit
