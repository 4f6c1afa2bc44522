-- uses: engagement_segments
SELECT *, round(1e3 * users / nullif(sum(users) OVER (), 0)) / 10 AS pct
FROM (
    SELECT engagement_segment, count(user_id) AS users
    FROM unnest(['high', 'medium', 'low']) AS segments (engagement_segment)
    LEFT JOIN engagement_segments USING (engagement_segment)
    GROUP BY ALL
)
