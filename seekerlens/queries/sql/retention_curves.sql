-- uses: cohort_retention
SELECT cohort_week, cohort_size, map(list(week_number), list(retention_rate_pct)) AS rate
FROM cohort_retention
GROUP BY ALL
