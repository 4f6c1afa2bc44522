-- uses: user_summary
SELECT engagement_segment, count(*) AS users,
    round(avg(round(1e3 * recruiter_response_rate))) / 10 AS avg_response_rate_pct,
    round(avg(1e3 * is_ghosted)) / 10 AS ghosting_rate_pct
FROM user_summary
WHERE did_apply = 1
GROUP BY ALL
