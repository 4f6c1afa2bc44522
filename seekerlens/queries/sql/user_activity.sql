-- uses: stage_events
SELECT user_id, device, source, ('profile_complete' IN kinds)::INT AS did_profile,
    ('job_apply' IN kinds)::INT AS did_apply, ('interview_invite' IN kinds)::INT AS got_invite,
    ('ghosted_by_recruiter' IN kinds)::INT AS was_ghosted,
    ('irrelevant_job_shown' IN kinds)::INT AS saw_irrelevant,
    len([kind FOR kind IN kinds IF kind = 'job_view']) AS job_views,
    len([kind FOR kind IN kinds IF kind = 'job_apply']) AS job_applies, len(kinds) AS total_events,
    list_min(times) AS first_seen_at, list_max(times) AS last_active_at
FROM (
    SELECT user_id, min(COLUMNS(['device', 'source'])), list(event_type) AS kinds,
        list(created_at) AS times
    FROM stage_events
    GROUP BY ALL
)
