-- uses: log_and_feed raw_events=log_and_feed stage_events
FROM stage_events WHERE delivery_id IS NOT NULL
