-- uses: user_ltv
SELECT coalesce(sum(estimated_ltv_usd), 0) AS total_ltv,
    round(avg(100 * estimated_ltv_usd)) / 100 AS avg_ltv,
    coalesce(sum(is_ghosted * estimated_ltv_usd), 0) AS ghosted_ltv,
    coalesce(sum(is_churned * estimated_ltv_usd), 0) AS churned_ltv
FROM user_ltv
