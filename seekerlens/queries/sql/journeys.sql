-- uses: timed_events
SELECT user_id, list(event_type ORDER BY created_at, event_type) AS journey
FROM (SELECT DISTINCT user_id, created_at, event_type FROM timed_events)
GROUP BY user_id
