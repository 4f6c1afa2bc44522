-- uses: user_summary
SELECT user_id, engagement_segment, source, COLUMNS('^is_'), got_invite, job_applies,
    (150 * got_invite + 70 * job_applies + 30 * is_activated)::DOUBLE AS estimated_ltv_usd,
    coalesce(MAP {'paid_ad': 50, 'referral': 30, 'email': 20}[source], 10)::DOUBLE
        AS estimated_cac_usd
FROM user_summary
