-- uses: week4_outcomes
SELECT event_type, min_count, count(*) FILTER (meets) AS users_meeting,
    count(*) FILTER (NOT meets) AS users_below,
    round(avg(1e3 * retained) FILTER (meets)) / 10 AS retention_meeting_pct,
    round(avg(1e3 * retained) FILTER (NOT meets)) / 10 AS retention_below_pct
FROM (
    SELECT *, len([kind FOR kind IN first_week IF kind = event_type]) >= min_count AS meets
    FROM (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS min_count
        FROM unnest(['job_search', 'job_view', 'job_apply']) AS kinds (event_type)
    )
    LEFT JOIN week4_outcomes ON true
)
GROUP BY ALL
