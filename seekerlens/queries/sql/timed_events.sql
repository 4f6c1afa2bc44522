-- uses: stage_events
-- Events with a time, each with its user's first day and the end of the log.
SELECT *, strftime(first_day, '%Y-%W') AS cohort_week, event_date - first_day AS day_number,
    (day_number // 7)::INT AS week_number, date_trunc('week', event_date)::DATE AS week_start
FROM (
    SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first_day,
        max(created_at) OVER () AS log_end
    FROM stage_events
    WHERE created_at IS NOT NULL
)
