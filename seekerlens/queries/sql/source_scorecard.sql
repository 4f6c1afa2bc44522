-- uses: user_summary funnel_depths week4_outcomes user_ltv
SELECT source, count(*) AS users,
    round(avg(1e3 * (depth = 6)::INT) FILTER (depth >= 1)) / 10 AS funnel_completion_pct,
    round(avg(1e3 * is_activated)) / 10 AS activation_rate_pct,
    round(avg(1e3 * is_ghosted) FILTER (did_apply = 1)) / 10 AS ghosting_rate_pct,
    round(avg(1e3 * is_churned) FILTER (days_since_signup >= 90)) / 10 AS churn_rate_pct,
    round(avg(1e3 * retained)) / 10 AS week4_retention_pct,
    round(100 * sum(estimated_ltv_usd) / sum(estimated_cac_usd)) / 100 AS ltv_cac_ratio
FROM user_summary
JOIN (SELECT user_id, depth FROM funnel_depths) USING (user_id)
JOIN (SELECT user_id, COLUMNS('_usd$') FROM user_ltv) USING (user_id)
LEFT JOIN week4_outcomes USING (user_id)
GROUP BY source
