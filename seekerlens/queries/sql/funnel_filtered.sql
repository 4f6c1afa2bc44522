-- uses: funnel_progress funnel_metrics
SELECT step_num, step_name, sum(here)::BIGINT AS users_reached,
    sum(one_before)::BIGINT AS users_at_prev_step,
    round(1e3 * users_reached / nullif(users_at_prev_step, 0)) / 10 AS conversion_rate_pct,
    round(1e3 * sum(one_before - here) / nullif(users_at_prev_step, 0)) / 10 AS drop_off_rate_pct,
    users_at_prev_step - users_reached AS users_dropped
FROM (SELECT step_num, step_name FROM funnel_metrics)
LEFT JOIN (FROM funnel_progress WHERE device = 'mobile' AND source = 'paid_ad')
    USING (step_num, step_name)
GROUP BY 1, 2
