-- uses: funnel_depths
-- Six rows per user: whether they got to the step, and to the one before it.
SELECT user_id, device, source, step_num::INT AS step_num, step_name,
    (depth >= step_num)::INT AS here, (depth >= greatest(step_num - 1, 1))::INT AS one_before
FROM funnel_depths, unnest([
    'session_start', 'signup', 'profile_complete', 'job_search', 'job_apply', 'interview_invite'
]) WITH ORDINALITY AS steps (step_name, step_num)
