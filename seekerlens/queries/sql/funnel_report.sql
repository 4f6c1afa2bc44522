-- uses: funnel_progress
WITH funnels AS (
    SELECT device_filter, source_filter, step_num, step_name, sum(here)::BIGINT AS users_reached,
        sum(one_before)::BIGINT AS users_at_prev_step,
        round(1e3 * users_reached / nullif(users_at_prev_step, 0)) / 10 AS conversion_rate_pct,
        round(1e3 * sum(one_before - here) / nullif(users_at_prev_step, 0)) / 10
            AS drop_off_rate_pct,
        users_at_prev_step - users_reached AS users_dropped
    FROM (
        SELECT *, unnest([source, 'All']) AS source_filter
        FROM (SELECT *, unnest([device, 'All']) AS device_filter FROM funnel_progress)
    )
    WHERE device_filter IS NOT NULL AND source_filter IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (rate, later_rate),
    CASE WHEN rate >= 100 THEN 'total' WHEN rate >= 50 THEN 'high' WHEN rate >= 25 THEN 'medium'
        WHEN rate < 25 THEN 'low' END AS severity,
    CASE WHEN later_rate >= 40 THEN 'high' WHEN later_rate >= 20 THEN 'medium'
        WHEN later_rate < 20 THEN 'low' END AS waterfall_band,
    later_rate IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY device_filter, source_filter ORDER BY later_rate DESC NULLS LAST, step_num
    ) AS is_worst_step
FROM (SELECT *, drop_off_rate_pct AS rate, if(step_num > 1, rate, NULL) AS later_rate FROM funnels)
