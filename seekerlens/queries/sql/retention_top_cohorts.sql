-- uses: cohort_retention retention_curves
FROM cohort_retention
SEMI JOIN (
    FROM retention_curves
    WHERE cardinality(rate) > 1
    ORDER BY cardinality(rate) DESC, cohort_week
    LIMIT 4
) USING (cohort_week)
