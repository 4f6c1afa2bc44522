-- uses: stage_events
SELECT user_id, device, source, COLUMNS(* EXCLUDE (user_id, device, source)) AS "ts_\0"
FROM (SELECT user_id, min(COLUMNS(['device', 'source'])) FROM stage_events GROUP BY ALL)
JOIN (
    PIVOT stage_events
    ON event_type IN (
        'session_start', 'signup', 'profile_complete', 'job_search', 'job_apply', 'interview_invite'
    )
    USING min(created_at)
    GROUP BY user_id
) USING (user_id)
