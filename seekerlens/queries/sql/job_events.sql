-- uses: stage_events
SELECT user_id, event_type, created_at, job_id, (SELECT max(created_at) FROM stage_events) AS now
FROM stage_events
JOIN (SELECT event_id, min(job_id) AS job_id FROM event_jobs GROUP BY event_id) USING (event_id)
WHERE created_at IS NOT NULL AND job_id IS NOT NULL
