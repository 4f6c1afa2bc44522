WITH complete AS (
    FROM (FROM raw_events UNION ALL BY NAME FROM event_deliveries)
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL
        AND event_type IS NOT NULL AND created_at IS NOT NULL
)
SELECT * EXCLUDE (delivery_id, received_at)
FROM complete
QUALIFY delivery_id IS NULL
    OR row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, delivery_id) = 1
