-- uses: funnel_progress funnel_metrics
SELECT audience, step_num, step_name, count(user_id) AS members,
    count(*) FILTER (here = 1) AS users_reached,
    round(1e3 * users_reached / nullif(sum(one_before), 0)) / 10 AS conversion_rate_pct
FROM (SELECT DISTINCT audience, user_id, step_num, step_name FROM audience_members, funnel_metrics)
LEFT JOIN funnel_progress USING (user_id, step_num, step_name)
GROUP BY 1, 2, 3
