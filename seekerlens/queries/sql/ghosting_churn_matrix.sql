-- uses: tenured_applicants
SELECT DISTINCT is_ghosted, is_churned,
    count(*) OVER (PARTITION BY is_ghosted, is_churned) AS user_count,
    round(1e3 * user_count / count(*) OVER (PARTITION BY is_ghosted)) / 10 AS pct_within_ghost_group
FROM tenured_applicants
