-- uses: cohort_decay
SELECT cohort_week, weeks_used, exp(a) AS fitted_week1_pct, pow(2, b) AS kept_per_doubling,
    least(exp(a) * pow(26, b), 100) AS forecast_week26_pct
FROM (
    SELECT cohort_week, count(*)::INT AS weeks_used, covar_pop(x, y) / nullif(var_pop(x), 0) AS b,
        avg(y) - b * avg(x) AS a
    FROM (
        SELECT cohort_week, ln(week_number) AS x, ln(100 * active_users / cohort_size) AS y
        FROM cohort_decay
        WHERE active_users > 0
    )
    GROUP BY cohort_week
    HAVING count(*) >= 3
)
