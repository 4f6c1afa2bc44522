-- uses: cohort_retention
SELECT cohort_week, coalesce(COLUMNS('^\d+$'), 0) AS "week_\0"
FROM (
    PIVOT cohort_retention
    ON week_number IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11)
    USING max(retention_rate_pct)
    GROUP BY cohort_week
)
