-- uses: funnel_first_touch
WITH flags AS (
    SELECT device, source,
        ts_session_start IS NOT NULL AND ts_signup IS NULL AS signup_dropout,
        ts_signup IS NOT NULL AND ts_profile_complete IS NULL AS profile_dropout,
        ts_job_search IS NOT NULL AND ts_job_apply IS NULL AS apply_dropout
    FROM funnel_first_touch
), counts AS (
    SELECT dropout_stage, device, source, count(*) AS users
    FROM flags
    UNPIVOT (dropped FOR dropout_stage IN (signup_dropout, profile_dropout, apply_dropout))
    WHERE dropped
    GROUP BY ALL
)
SELECT *, round(1e3 * users / sum(users) OVER (PARTITION BY dropout_stage)) / 10 AS pct
FROM counts
