-- uses: timed_events
SELECT user_id, mark_hours, first_applied_at, first_applied_at + to_hours(mark_hours) AS due_at,
    invited_at
FROM (
    SELECT user_id, log_end, unnest([72, 168]) AS mark_hours,
        min(created_at) FILTER (event_type = 'job_apply') AS first_applied_at,
        min(created_at) FILTER (event_type = 'interview_invite') AS invited_at
    FROM timed_events
    GROUP BY user_id, log_end
)
WHERE due_at <= log_end AND (invited_at IS NULL OR invited_at > due_at)
