-- uses: user_summary
SELECT count(*) AS total_users, sum(is_activated)::BIGINT AS activated_users,
    round(1e3 * activated_users / total_users) / 10 AS activation_rate_pct,
    sum(is_ghosted)::BIGINT AS ghosted_users,
    round(avg(1e3 * is_ghosted) FILTER (did_apply = 1)) / 10 AS ghosting_rate_pct,
    sum(eligible::INT)::BIGINT AS churn_eligible_users, sum(is_churned)::BIGINT AS churned_users,
    round(avg(1e3 * is_churned) FILTER (eligible)) / 10 AS churn_rate_pct,
    round(avg(round(1e3 * relevance_score))) / 1e3 AS avg_relevance_score,
    count(*) FILTER (total_events >= 10) AS high_engagement_users,
    count(*) FILTER (total_events BETWEEN 3 AND 9) AS medium_engagement_users,
    count(*) FILTER (total_events < 3) AS low_engagement_users
FROM (SELECT *, coalesce(days_since_signup >= 90, false) AS eligible FROM user_summary)
