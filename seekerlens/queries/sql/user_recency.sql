-- uses: user_activity
SELECT *,
    round(epoch(max(last_active_at) OVER () - last_active_at) / 8640) / 10 AS days_since_active,
    round(epoch(max(last_active_at) OVER () - first_seen_at) / 8640) / 10 AS days_since_signup
FROM user_activity
