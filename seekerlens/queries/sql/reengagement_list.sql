-- uses: user_summary
SELECT user_id, source, engagement_segment, job_applies, days_since_active, is_churned,
    (70 * job_applies + 30 * is_activated)::DOUBLE AS estimated_ltv_usd,
    row_number() OVER (ORDER BY estimated_ltv_usd DESC, days_since_active, user_id) AS priority
FROM user_summary
WHERE is_ghosted = 1 AND days_since_active > 30
