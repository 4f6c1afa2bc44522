-- uses: stage_events
SELECT events_loaded, events_staged, events_loaded - events_staged AS events_rejected,
    bad_timestamps, repeated_ids, unknown_types
FROM (
    SELECT (SELECT count(*) FROM raw_events) AS events_loaded, count(*) AS events_staged,
        count(*) - count(created_at) AS bad_timestamps,
        count(*) - count(DISTINCT event_id) AS repeated_ids,
        count(*) FILTER (event_type NOT IN (
            'session_start', 'signup', 'profile_complete', 'resume_upload', 'job_search',
            'job_view',
            'job_apply', 'interview_invite', 'irrelevant_job_shown', 'ghosted_by_recruiter'
        )) AS unknown_types
    FROM stage_events
)
