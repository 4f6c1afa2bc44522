-- uses: early_events
SELECT user_id, is_holdout,
    list_has_all(in_28d, ['profile_complete', 'job_apply'])::INT AS activated_later
FROM early_events
WHERE days_observed >= 28 AND NOT list_has_all(in_1d, ['profile_complete', 'job_apply'])
