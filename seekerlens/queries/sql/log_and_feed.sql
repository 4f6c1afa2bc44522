-- Raw events and deliveries together. The rows of the log have a null delivery_id.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM event_deliveries
UNION ALL BY NAME
FROM raw_events
