-- uses: timed_events
SELECT DISTINCT user_id, cohort_week, first_day AS cohort_date, event_date AS active_date,
    week_number
FROM timed_events
