-- uses: user_ltv
SELECT engagement_segment, count(*) AS users, min(worth) AS min_ltv, q[1] AS q1, q[2] AS median_ltv,
    q[3] AS q3, max(worth) AS max_ltv, avg(worth) AS mean_ltv,
    min(worth) FILTER (inside) AS whisker_lo, max(worth) FILTER (inside) AS whisker_hi,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT engagement_segment, estimated_ltv_usd AS worth,
        quantile_cont(worth, [0.25, 0.5, 0.75]) OVER (PARTITION BY engagement_segment) AS q,
        worth BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM user_ltv
)
GROUP BY engagement_segment, q
