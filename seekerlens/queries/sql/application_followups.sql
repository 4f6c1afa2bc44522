-- uses: timed_events
SELECT user_id, applied_at, next_invite_at,
    applied_at + INTERVAL 72 HOUR <= least(log_end, next_invite_at - INTERVAL 1 SECOND) AS due_72h,
    applied_at + INTERVAL 168 HOUR <= least(log_end, next_invite_at - INTERVAL 1 SECOND) AS due_7d
FROM (
    SELECT DISTINCT user_id, created_at AS applied_at, log_end
    FROM timed_events
    WHERE event_type = 'job_apply'
)
ASOF LEFT JOIN (
    SELECT user_id AS invitee, created_at AS next_invite_at
    FROM timed_events
    WHERE event_type = 'interview_invite'
) ON invitee = user_id AND next_invite_at > applied_at
