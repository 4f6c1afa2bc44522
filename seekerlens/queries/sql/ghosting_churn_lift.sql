-- uses: tenured_applicants
SELECT ghosted / 10 AS ghosted_churn_pct, responded / 10 AS responded_churn_pct,
    (1000 - ghosted) / 10 AS ghosted_retained_pct,
    (1000 - responded) / 10 AS responded_retained_pct,
    (ghosted - responded) / 10 AS lift_pp
FROM (
    SELECT coalesce(round(avg(1e3 * is_churned) FILTER (is_ghosted = 1)), 0) AS ghosted,
        coalesce(round(avg(1e3 * is_churned) FILTER (is_ghosted = 0)), 0) AS responded
    FROM tenured_applicants
)
