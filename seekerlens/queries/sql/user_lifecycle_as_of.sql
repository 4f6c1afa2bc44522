-- uses: stage_events
SELECT user_id,
    round(epoch(TIMESTAMP '2025-03-01' - min(created_at)) / 8640) / 10 AS days_since_signup,
    round(epoch(TIMESTAMP '2025-03-01' - max(created_at)) / 8640) / 10 AS days_since_active,
    list_has_all(list(event_type), ['profile_complete', 'job_apply'])::INT AS is_activated,
    ('job_apply' IN list(event_type) AND 'interview_invite' NOT IN list(event_type))::INT
        AS is_ghosted,
    (days_since_signup >= 90 AND days_since_active > 30)::INT AS is_churned
FROM stage_events
WHERE created_at <= TIMESTAMP '2025-03-01'
GROUP BY user_id
