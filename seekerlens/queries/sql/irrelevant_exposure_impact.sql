-- uses: week4_outcomes
SELECT if(share >= 0.5, 'high', if(share >= 0.2, 'medium', 'low')) AS exposure,
    count(*) AS users,
    round(avg(1e3 * ('job_apply' IN first_week)::INT)) / 10 AS first_week_apply_pct,
    round(avg(1e3 * retained)) / 10 AS week4_retention_pct
FROM (
    SELECT *, len([kind FOR kind IN first_week IF kind = 'job_view']) AS viewed,
        len([kind FOR kind IN first_week IF kind = 'irrelevant_job_shown']) AS irrelevant,
        irrelevant / nullif(irrelevant + viewed, 0) AS share
    FROM week4_outcomes
)
WHERE share IS NOT NULL
GROUP BY exposure
