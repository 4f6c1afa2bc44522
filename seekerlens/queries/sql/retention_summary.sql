-- uses: cohort_retention
SELECT count(*) AS total_rows, max(week_number) AS max_week,
    round(avg(round(10 * retention_rate_pct)) FILTER (week_number = 1)) / 10 AS week1_avg,
    round(avg(round(10 * retention_rate_pct)) FILTER (week_number = 4)) / 10 AS week4_avg
FROM cohort_retention
