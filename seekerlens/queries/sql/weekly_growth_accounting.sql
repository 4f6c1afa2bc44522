-- uses: timed_events
WITH active AS (
    SELECT DISTINCT week_start, user_id, first_day >= week_start AS is_new FROM timed_events
), compared AS (
    FROM active
    FULL JOIN (SELECT week_start + 7 AS week_start, user_id, true AS was_active FROM active)
        USING (week_start, user_id)
)
SELECT week_start, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
    count(is_new) FILTER (was_active) AS retained_users,
    active_users - new_users - retained_users AS returning_users,
    count(was_active) FILTER (is_new IS NULL) AS lapsed_users
FROM (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
        AS week_start
    FROM active
)
LEFT JOIN compared USING (week_start)
GROUP BY week_start
