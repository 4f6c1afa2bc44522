-- uses: user_ltv
SELECT is_automated, count(*) AS users, sum(total_events)::BIGINT AS events,
    round(avg(1e1 * job_applies)) / 10 AS avg_applies,
    round(avg(100 * estimated_ltv_usd)) / 100 AS avg_ltv, sum(estimated_ltv_usd) AS total_ltv,
    round(1e3 * total_ltv / nullif(sum(total_ltv) OVER (), 0)) / 10 AS ltv_share_pct
FROM user_ltv
JOIN (
    SELECT user_id, total_events, 200 * total_events >= sum(total_events) OVER () AS is_automated
    FROM user_activity
) USING (user_id)
GROUP BY is_automated
