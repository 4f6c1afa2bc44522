-- uses: log_and_feed raw_events=log_and_feed stage_events
SELECT * EXCLUDE (delivery_id, received_at), delivery_id
FROM stage_events
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at DESC NULLS LAST, delivery_id DESC, created_at NULLS LAST, user_id,
        event_type, device NULLS LAST, city NULLS LAST, source NULLS LAST
) = 1
