-- uses: funnel_metrics
FROM funnel_metrics
WHERE step_num > 1 AND drop_off_rate_pct IS NOT NULL
ORDER BY drop_off_rate_pct DESC, step_num
LIMIT 1
