-- uses: time_to_convert
SELECT
    round(avg(round(10 * mins_session_to_signup)) FILTER (mins_session_to_signup > 0)) / 10
        AS avg_session_to_signup,
    round(avg(round(10 * mins_signup_to_profile)) FILTER (mins_signup_to_profile > 0)) / 10
        AS avg_signup_to_profile,
    round(avg(round(10 * mins_profile_to_search)) FILTER (mins_profile_to_search > 0)) / 10
        AS avg_profile_to_search,
    round(avg(round(10 * mins_search_to_apply)) FILTER (mins_search_to_apply > 0)) / 10
        AS avg_search_to_apply,
    round(avg(round(10 * days_apply_to_invite)) FILTER (days_apply_to_invite > 0)) / 10
        AS avg_apply_to_invite
FROM time_to_convert
