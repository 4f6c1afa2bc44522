-- uses: tenured_applicants
SELECT * EXCLUDE (p, q),
    round(
        1e3 * (ghosted_churned * responded_users - responded_churned * ghosted_users)
        / nullif(ghosted_users * responded_users, 0)
    )::BIGINT / 10 AS lift_pp,
    196 * sqrt(p * (1 - p) / ghosted_users + q * (1 - q) / responded_users) AS margin_pp
FROM (
    SELECT source, count(*) FILTER (is_ghosted = 1) AS ghosted_users,
        count(*) FILTER (is_ghosted = 1 AND is_churned = 1) AS ghosted_churned,
        count(*) FILTER (is_ghosted = 0) AS responded_users,
        count(*) FILTER (is_ghosted = 0 AND is_churned = 1) AS responded_churned,
        avg(is_churned) FILTER (is_ghosted = 1) AS p, avg(is_churned) FILTER (is_ghosted = 0) AS q
    FROM tenured_applicants
    GROUP BY ALL
)
