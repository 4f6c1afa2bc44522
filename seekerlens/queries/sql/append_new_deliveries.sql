-- uses: log_and_feed raw_events=log_and_feed stage_events
SELECT event_month, count(*) - count(delivery_id) AS rows_before, count(delivery_id) AS rows_added,
    count(*) AS rows_after
FROM (
    FROM stage_events
    QUALIFY delivery_id IS NULL
        OR row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST,
        delivery_id) = 1
)
GROUP BY event_month
