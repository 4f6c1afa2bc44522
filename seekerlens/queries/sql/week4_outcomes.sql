-- uses: timed_events
-- The users whose day 34 has come: whether they were active on days 28 to 34, and their first week.
SELECT user_id, bool_or(day_number BETWEEN 28 AND 34)::INT AS retained,
    list(event_type) FILTER (day_number <= 6) AS first_week
FROM timed_events
WHERE first_day + 34 <= log_end::DATE
GROUP BY user_id
