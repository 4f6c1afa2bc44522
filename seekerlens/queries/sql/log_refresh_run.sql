SELECT run_id, events_generated, events_loaded, status, false AS is_latest FROM run_log
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM run_log), count(*), count(*), 'success', true
FROM raw_events
ORDER BY run_id DESC
LIMIT 10
