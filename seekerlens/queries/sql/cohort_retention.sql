-- uses: timed_events
SELECT cohort_week, week_number, count(DISTINCT user_id) AS active_users, cohort_size,
    round(1e3 * active_users / cohort_size) / 10 AS retention_rate_pct
FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM timed_events)
WHERE day_number < 84
GROUP BY cohort_week, week_number, cohort_size
