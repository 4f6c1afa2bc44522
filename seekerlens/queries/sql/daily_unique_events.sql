-- uses: staged_deliveries
SELECT event_date, event_type, count(DISTINCT (event_id, created_at)) AS unique_events
FROM staged_deliveries
WHERE received_at <= created_at + INTERVAL 604800 SECOND
GROUP BY ALL
