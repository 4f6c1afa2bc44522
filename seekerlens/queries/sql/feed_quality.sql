-- uses: staged_deliveries
SELECT date_trunc('hour', feed.received_at) AS hour_start, count(*) AS deliveries,
    deliveries - count(staged.event_id) AS rejected,
    count(staged.event_id) - count(delay) AS bad_timestamps,
    count(*) FILTER (delay < 0) AS future_dated, count(*) FILTER (delay > 3600) AS late,
    count(*) FILTER (delay BETWEEN 0 AND 3600) AS on_time
FROM log_and_feed AS feed
LEFT JOIN (SELECT *, epoch(received_at - created_at) AS delay FROM staged_deliveries) AS staged
    USING (delivery_id)
WHERE delivery_id IS NOT NULL
GROUP BY hour_start
