-- uses: timed_events
SELECT *, round(1e3 * users / sum(users) OVER (PARTITION BY segment_before)) / 10 AS pct
FROM (
    SELECT segments[1] AS segment_before, segments[2] AS segment_now, count(*) AS users
    FROM (
        SELECT [
            CASE WHEN n >= 10 THEN 'high' WHEN n >= 3 THEN 'medium' WHEN n >= 1 THEN 'low'
                ELSE 'none' END
            FOR n IN [count(*) FILTER (created_at <= log_end - INTERVAL 672 HOUR), count(*)]
        ] AS segments
        FROM timed_events
        GROUP BY user_id
    )
    GROUP BY ALL
)
