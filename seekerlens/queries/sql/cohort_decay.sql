-- uses: timed_events
WITH cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
        max(log_end)::DATE - max(first_day) AS days_seen, unnest(range(1, 12))::INT AS k
    FROM timed_events
    GROUP BY cohort_week
)
SELECT cohort_week, k AS week_number, cohort_size,
    count(DISTINCT user_id) FILTER (day_number // 7 = k) AS active_users,
    count(DISTINCT user_id) FILTER (day_number // 7 = k - 1) - active_users AS users_lost,
    round(1e3 * users_lost / cohort_size)::BIGINT / 10 AS drop_pp,
    row_number() OVER (PARTITION BY cohort_week ORDER BY users_lost DESC, k) = 1 AS is_steepest
FROM cohorts JOIN timed_events USING (cohort_week)
WHERE 7 * k + 6 <= days_seen
GROUP BY cohort_week, k, cohort_size
