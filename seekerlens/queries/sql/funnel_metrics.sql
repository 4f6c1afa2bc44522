-- uses: funnel_progress
SELECT step_num::INT AS step_num, steps.step_name, sum(here)::BIGINT AS users_reached,
    sum(one_before)::BIGINT AS users_at_prev_step,
    round(1e3 * users_reached / nullif(users_at_prev_step, 0)) / 10 AS conversion_rate_pct,
    round(1e3 * sum(one_before - here) / nullif(users_at_prev_step, 0)) / 10 AS drop_off_rate_pct,
    users_at_prev_step - users_reached AS users_dropped
FROM unnest([
    'session_start', 'signup', 'profile_complete', 'job_search', 'job_apply', 'interview_invite'
]) WITH ORDINALITY AS steps (step_name, step_num)
LEFT JOIN funnel_progress USING (step_num)
GROUP BY 1, 2
