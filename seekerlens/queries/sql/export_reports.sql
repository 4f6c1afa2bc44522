-- uses: funnel_report dropout_profiles cohort_retention
SELECT 'funnel' AS section,
    row_number() OVER (
        ORDER BY device_filter <> 'All', device_filter, source_filter <> 'All', source_filter,
            step_num
    ) AS position,
    device_filter AS device, source_filter AS source, step_name AS label, step_num AS step,
    users_reached AS users, users_at_prev_step AS base_users, drop_off_rate_pct AS pct,
    severity, waterfall_band, is_worst_step
FROM funnel_report
UNION ALL BY NAME
SELECT 'dropouts' AS section,
    row_number() OVER (
        ORDER BY dropout_stage, users DESC, device NULLS FIRST, source NULLS FIRST
    ) AS position,
    device, source, dropout_stage AS label, users, pct
FROM dropout_profiles
UNION ALL BY NAME
SELECT 'retention' AS section, row_number() OVER (ORDER BY cohort_week, week_number) AS position,
    cohort_week AS label, week_number AS step, active_users AS users, cohort_size AS base_users,
    retention_rate_pct AS pct
FROM cohort_retention
