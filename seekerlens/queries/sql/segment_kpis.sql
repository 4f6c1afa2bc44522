-- uses: user_summary
SELECT engagement_segment, count(*) AS users,
    round(avg(1e3 * is_activated)) / 10 AS activation_rate,
    round(avg(1e3 * is_ghosted)) / 10 AS ghosting_rate,
    round(avg(1e3 * is_churned)) / 10 AS churn_rate,
    round(avg(1e1 * job_views)) / 10 AS avg_job_views,
    round(avg(1e1 * job_applies)) / 10 AS avg_applies,
    round(avg(round(1e3 * relevance_score))) / 1e3 AS avg_relevance,
    round(avg(round(1e3 * recruiter_response_rate))) / 10 AS avg_response_rate
FROM user_summary
GROUP BY ALL
