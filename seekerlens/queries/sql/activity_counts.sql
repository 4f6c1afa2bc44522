-- uses: stage_events
SELECT user_id, count(*) FILTER (event_type = 'session_start') AS sessions,
    count(*) FILTER (event_type = 'job_search') AS job_searches,
    count(*) FILTER (event_type = 'job_view') AS job_views,
    count(*) FILTER (event_type = 'job_apply') AS job_applies,
    count(*) FILTER (event_type = 'interview_invite') AS invites
FROM stage_events
GROUP BY user_id
