-- uses: stage_events
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM stage_events
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY created_at NULLS LAST, user_id, event_type, device NULLS LAST, city NULLS LAST,
        source NULLS LAST
) = 1
