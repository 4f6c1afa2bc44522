-- uses: user_summary time_to_convert dropout_profiles ghosting_churn_matrix north_star_trend
-- uses: ltv_cac_summary cohort_activity behavioral_retention retention_health
SELECT table_name, row_count::BIGINT AS row_count
FROM (VALUES
    ('stg_events', (SELECT count(*) FROM stage_events)),
    ('funnel_time_to_convert', (SELECT count(*) FROM time_to_convert)),
    ('funnel_metrics', 6),
    ('funnel_dropout_profiles', (SELECT count(*) FROM dropout_profiles)),
    ('kpi_summary', 1),
    ('ghosting_churn_matrix', (SELECT count(*) FROM ghosting_churn_matrix)),
    ('north_star_metric', (SELECT count(*) FROM north_star_trend)),
    ('ltv_cac_summary', (SELECT count(*) FROM ltv_cac_summary)),
    ('aarrr_summary', 5),
    ('platform_health_score', 1),
    ('cohort_activity', (SELECT count(*) FROM cohort_activity)),
    ('cohort_retention', (SELECT count(*) FROM cohort_retention)),
    ('behavioral_cohort_retention', (SELECT count(*) FROM behavioral_retention)),
    ('cohort_retention_health', (SELECT count(*) FROM retention_health))
) AS counts (table_name, row_count)
UNION ALL
SELECT unnest([
    'funnel_base', 'funnel_ordered', 'funnel_strict', 'user_summary', 'ltv_proxy', 'user_cohorts'
]), count(*)
FROM user_summary
