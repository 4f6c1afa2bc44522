-- uses: early_events
SELECT user_id, is_holdout, worth[1]::DOUBLE AS ltv_7d, worth[2]::DOUBLE AS ltv_84d
FROM (
    SELECT *, [
        70 * len([kind FOR kind IN kinds IF kind = 'job_apply'])
        + 150 * ('interview_invite' IN kinds)::INT
        + 30 * list_has_all(kinds, ['profile_complete', 'job_apply'])::INT
        FOR kinds IN [in_7d, in_84d]
    ] AS worth
    FROM early_events
    WHERE days_observed >= 84
)
