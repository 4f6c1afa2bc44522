-- uses: funnel_first_touch
WITH seconds AS (
    SELECT user_id, 60 AS a_minute, 86400 AS a_day,
        epoch(ts_signup - ts_session_start) AS to_signup,
        epoch(ts_profile_complete - ts_signup) AS to_profile,
        epoch(ts_job_search - ts_profile_complete) AS to_search,
        epoch(ts_job_apply - ts_job_search) AS to_apply,
        epoch(ts_interview_invite - ts_job_apply) AS to_invite
    FROM funnel_first_touch
    WHERE ts_session_start IS NOT NULL
)
SELECT user_id,
    round(10 * to_signup / a_minute)::BIGINT / 10 AS mins_session_to_signup,
    round(10 * to_profile / a_minute)::BIGINT / 10 AS mins_signup_to_profile,
    round(10 * to_search / a_minute)::BIGINT / 10 AS mins_profile_to_search,
    round(10 * to_apply / a_minute)::BIGINT / 10 AS mins_search_to_apply,
    round(10 * to_invite / a_day)::BIGINT / 10 AS days_apply_to_invite
FROM seconds
