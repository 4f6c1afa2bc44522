-- uses: funnel_progress user_cohorts
SELECT cohort_week, step_num, step_name, sum(here)::BIGINT AS users_reached,
    sum(one_before)::BIGINT AS users_at_prev_step,
    round(1e3 * users_reached / nullif(users_at_prev_step, 0)) / 10 AS conversion_rate_pct,
    round(1e3 * sum(one_before - here) / nullif(users_at_prev_step, 0)) / 10 AS drop_off_rate_pct,
    users_at_prev_step - users_reached AS users_dropped
FROM funnel_progress
JOIN user_cohorts USING (user_id)
WHERE cohort_week IS NOT NULL
GROUP BY 1, 2, 3
