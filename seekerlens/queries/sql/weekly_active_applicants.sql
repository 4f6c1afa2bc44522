-- uses: stage_events
SELECT event_week,
    if(event_week IS NULL, 0, searchers + applicants - total_weekly_users)
        AS weekly_active_applicants,
    searchers, applicants, total_weekly_users
FROM (
    SELECT event_week, count(DISTINCT user_id) AS total_weekly_users,
        count(DISTINCT user_id) FILTER (event_type = 'job_search') AS searchers,
        count(DISTINCT user_id) FILTER (event_type = 'job_apply') AS applicants
    FROM stage_events
    WHERE event_type IN ('job_search', 'job_apply')
    GROUP BY ALL
)
