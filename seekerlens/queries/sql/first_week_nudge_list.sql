-- uses: user_summary
SELECT user_id, device, source, days_since_signup, [
        step FOR step IN ['signup', 'profile_complete', 'job_search', 'job_apply']
            IF step NOT IN done
    ][1] AS next_step
FROM user_summary
JOIN (SELECT user_id, list(event_type) AS done FROM stage_events GROUP BY ALL) USING (user_id)
WHERE days_since_signup < 7 AND is_activated = 0
