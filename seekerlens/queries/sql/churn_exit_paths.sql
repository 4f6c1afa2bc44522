-- uses: journeys user_summary
SELECT *, round(1e3 * users / sum(users) OVER (PARTITION BY is_ghosted)) / 10 AS pct
FROM (
    SELECT is_ghosted, journey[-3] AS third_last_type, journey[-2] AS second_last_type,
        journey[-1] AS last_type, count(*) AS users
    FROM journeys JOIN user_summary USING (user_id)
    WHERE is_churned = 1
    GROUP BY ALL
)
