-- uses: timed_events
-- Per user: the days they have been observed, and their event types in their first 1 to 84 days.
SELECT user_id, right(user_id, 1) IN ('0', '5') AS is_holdout,
    epoch(max(log_end) - min(created_at)) / 86400 AS days_observed,
    list(event_type) FILTER (age < 1) AS in_1d, list(event_type) FILTER (age < 7) AS in_7d,
    list(event_type) FILTER (age < 28) AS in_28d, list(event_type) FILTER (age < 84) AS in_84d
FROM (
    SELECT *, epoch(created_at - min(created_at) OVER (PARTITION BY user_id)) / 86400 AS age
    FROM timed_events
)
GROUP BY user_id
