-- uses: timed_events numbered_steps
WITH RECURSIVE firsts AS (
    SELECT funnel_name, place, user_id, min(created_at) AS reached_at
    FROM timed_events JOIN numbered_steps USING (event_type)
    GROUP BY ALL
), chains AS (
    FROM firsts WHERE place = 1
    UNION ALL
    SELECT firsts.*
    FROM chains JOIN firsts USING (funnel_name, user_id)
    WHERE firsts.place = chains.place + 1 AND firsts.reached_at > chains.reached_at
), counts AS (
    SELECT funnel_name, step_num, event_type, count(user_id) AS users_reached
    FROM numbered_steps LEFT JOIN chains USING (funnel_name, place)
    GROUP BY ALL
)
SELECT *, round(1e3 * users_reached / nullif(lag(users_reached, 1, users_reached) OVER (
        PARTITION BY funnel_name ORDER BY step_num
    ), 0)) / 10 AS conversion_rate_pct
FROM counts
