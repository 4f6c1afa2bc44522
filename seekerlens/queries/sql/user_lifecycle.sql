-- uses: user_recency
SELECT *, (did_profile = 1 AND did_apply = 1)::INT AS is_activated,
    (did_apply = 1 AND got_invite = 0)::INT AS is_ghosted,
    coalesce(days_since_signup >= 90 AND days_since_active > 30, false)::INT AS is_churned
FROM user_recency
