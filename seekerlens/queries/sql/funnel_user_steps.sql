-- uses: funnel_depths
SELECT user_id, in_order[1] AS reached_session_start, in_order[2] AS reached_signup,
    in_order[3] AS reached_profile_complete, in_order[4] AS reached_job_search,
    in_order[5] AS reached_job_apply, in_order[6] AS reached_interview_invite,
    (depth >= 1)::INT AS s1, (depth >= 2)::INT AS s2, (depth >= 3)::INT AS s3,
    (depth >= 4)::INT AS s4, (depth >= 5)::INT AS s5, (depth >= 6)::INT AS s6
FROM funnel_depths
