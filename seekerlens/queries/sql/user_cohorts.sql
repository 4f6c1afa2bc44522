-- uses: user_activity
SELECT user_id, first_seen_at::DATE AS cohort_date, strftime(first_seen_at, '%Y-%W') AS cohort_week,
    strftime(first_seen_at, '%Y-%m') AS cohort_month
FROM user_activity
