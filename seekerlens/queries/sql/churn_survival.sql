-- uses: user_summary behavior_groups
WITH durations AS (
    SELECT behavior_group, is_churned, floor(epoch(
        if(is_churned = 1, last_active_at, max(last_active_at) OVER ()) - first_seen_at
    ) / 86400)::INT AS days
    FROM user_summary JOIN behavior_groups USING (user_id)
), losses AS (
    SELECT behavior_group, days AS tenure_day, count(*) AS churned
    FROM durations
    WHERE is_churned = 1
    GROUP BY ALL
)
SELECT behavior_group, tenure_day, count(*) AS at_risk, churned,
    product(1 - churned / at_risk) OVER (PARTITION BY behavior_group ORDER BY tenure_day)
        AS survival
FROM losses JOIN durations USING (behavior_group)
WHERE days >= tenure_day
GROUP BY behavior_group, tenure_day, churned
