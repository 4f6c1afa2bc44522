-- uses: user_ltv
SELECT *,
    if(ltv_cac_ratio >= 3, 'good', if(ltv_cac_ratio >= 1.5, 'fair', 'poor')) AS ratio_band,
    row_number() OVER (ORDER BY ltv_cac_ratio DESC, engagement_segment, source NULLS FIRST)::INT
        AS position
FROM (
    SELECT engagement_segment, source, count(*) AS users,
        round(avg(100 * estimated_ltv_usd)) / 100 AS avg_ltv,
        round(avg(100 * estimated_cac_usd)) / 100 AS avg_cac,
        round(100 * sum(estimated_ltv_usd) / sum(estimated_cac_usd)) / 100 AS ltv_cac_ratio,
        sum(estimated_ltv_usd) AS total_ltv
    FROM user_ltv
    GROUP BY ALL
)
