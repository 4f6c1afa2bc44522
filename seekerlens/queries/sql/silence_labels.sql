-- uses: timed_events
-- The users active in the 30 days up to the cutoff, and whether they had no event after it.
SELECT user_id, right(user_id, 1) IN ('0', '5') AS is_holdout,
    (max(created_at) <= cutoff)::INT AS went_silent
FROM (SELECT *, log_end - INTERVAL 720 HOUR AS cutoff FROM timed_events)
GROUP BY user_id, cutoff
HAVING bool_or(created_at <= cutoff AND created_at > cutoff - INTERVAL 720 HOUR)
