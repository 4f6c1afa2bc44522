-- uses: timed_events behavior_groups
SELECT behavior_group, week_number, count(DISTINCT user_id) AS active_users, group_size,
    round(1e3 * active_users / group_size) / 10 AS retention_rate_pct
FROM (SELECT *, count(*) OVER (PARTITION BY behavior_group) AS group_size FROM behavior_groups)
JOIN timed_events USING (user_id)
WHERE day_number < 84
GROUP BY behavior_group, week_number, group_size
