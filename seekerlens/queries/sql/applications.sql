-- uses: job_events
WITH applied AS (
    SELECT user_id, job_id, now, min(created_at) AS applied_at
    FROM job_events
    WHERE event_type = 'job_apply'
    GROUP BY ALL
), answered AS (
    SELECT *, (
        SELECT min(created_at)
        FROM job_events AS invite
        WHERE invite.event_type = 'interview_invite' AND invite.created_at > applied.applied_at
            AND invite.user_id = applied.user_id AND invite.job_id = applied.job_id
    ) AS answered_at
    FROM applied
)
SELECT user_id, job_id, recruiter_id, applied_at, answered_at,
    epoch(answered_at - applied_at)::BIGINT AS wait_seconds,
    CASE WHEN answered_at IS NOT NULL THEN 'answered'
        WHEN applied_at <= now - INTERVAL 168 HOUR THEN 'ghosted'
        ELSE 'waiting' END AS status
FROM answered
LEFT JOIN job_postings USING (job_id)
