-- uses: log_and_feed raw_events=log_and_feed stage_events
WITH sides AS (
    SELECT side, user_id, min(event_date) OVER (PARTITION BY side, user_id) AS first_day,
        strftime(first_day, '%Y-%W') AS cohort_week,
        ((event_date - first_day) // 7)::INT AS week_number
    FROM (SELECT *, unnest(['before', 'after']) AS side FROM stage_events)
    WHERE created_at IS NOT NULL AND (side = 'after' OR delivery_id IS NULL)
), cells AS (
    SELECT side, cohort_week, week_number, count(DISTINCT user_id) AS active, size,
        round(1e3 * active / size) / 10 AS rate
    FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY side, cohort_week) AS size
        FROM sides)
    WHERE week_number <= 11
    GROUP BY side, cohort_week, week_number, size
)
SELECT cohort_week, week_number, b.active AS active_users_before, a.active AS active_users_after,
    b.size AS cohort_size_before, a.size AS cohort_size_after, b.rate AS rate_pct_before,
    a.rate AS rate_pct_after
FROM (FROM cells WHERE side = 'before') AS b
FULL JOIN (FROM cells WHERE side = 'after') AS a USING (cohort_week, week_number)
WHERE b.active IS DISTINCT FROM a.active OR b.size IS DISTINCT FROM a.size
