-- uses: timed_events
-- Every week summarises all users again, from the events up to its last one.
WITH standings AS (
    SELECT weeks.week_start, bool_or(event_type = 'job_apply') AS applied,
        bool_or(event_type = 'profile_complete') AS profiled,
        bool_or(event_type = 'interview_invite') AS invited,
        round(epoch(moment - min(created_at)) / 8640) >= 900 AS eligible,
        round(epoch(moment - max(created_at)) / 8640) > 300 AS idle,
        round(1e3 * count(*) FILTER (event_type = 'job_apply') / nullif(
            count(*) FILTER (event_type = 'job_view')
                + bool_or(event_type = 'irrelevant_job_shown')::INT,
            0
        )) AS relevance
    FROM (SELECT week_start, max(created_at) AS moment FROM timed_events GROUP BY ALL) AS weeks
    JOIN timed_events ON created_at <= moment
    GROUP BY weeks.week_start, moment, user_id
)
SELECT week_start, count(*) AS total_users,
    round(avg(1e3 * (applied AND profiled)::INT)) / 10 AS activation_rate_pct,
    round(avg(1e3 * (NOT invited)::INT) FILTER (applied)) / 10 AS ghosting_rate_pct,
    round(avg(1e3 * idle::INT) FILTER (eligible)) / 10 AS churn_rate_pct,
    round(avg(relevance)) / 1e3 AS avg_relevance_score,
    round((
        0.35 * activation_rate_pct + 0.30 * (100 - ghosting_rate_pct)
        + 0.25 * (100 - churn_rate_pct) + 10 * avg_relevance_score
    )::DECIMAL(18, 3), 1)::DOUBLE AS health_score
FROM standings
GROUP BY week_start
