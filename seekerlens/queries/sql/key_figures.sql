-- uses: stage_events cohort_activity funnel_metrics overview_report retention_summary ltv_at_risk
SELECT (SELECT count(*) FROM stage_events) AS staged_events,
    (SELECT count(*) FROM cohort_activity) AS user_days,
    (SELECT users_reached FROM funnel_metrics WHERE step_num = 6) AS funnel_finishers,
    total_users, latest_week, latest_count, churn_rate_pct, health_score,
    (SELECT week4_avg FROM retention_summary) AS week4_avg,
    (SELECT total_ltv FROM ltv_at_risk) AS total_ltv
FROM overview_report
