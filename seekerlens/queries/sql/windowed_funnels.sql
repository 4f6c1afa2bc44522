-- uses: timed_events numbered_steps
-- From every possible start, take the earliest next step each time.
WITH RECURSIVE candidates AS (
    SELECT DISTINCT funnel_name, place, user_id, created_at
    FROM timed_events JOIN numbered_steps USING (event_type)
), links AS MATERIALIZED (
    SELECT here.*, onward.created_at AS next_at
    FROM candidates AS here
    ASOF JOIN candidates AS onward
        ON onward.funnel_name = here.funnel_name AND onward.user_id = here.user_id
        AND onward.place = here.place + 1 AND onward.created_at > here.created_at
), chains AS (
    SELECT *, created_at AS started_at FROM candidates WHERE place = 1
    UNION ALL
    SELECT funnel_name, place + 1, user_id, next_at, started_at
    FROM chains JOIN links USING (funnel_name, place, user_id, created_at)
    WHERE next_at <= started_at + INTERVAL 14 DAY
), counts AS (
    SELECT funnel_name, step_num, event_type, count(DISTINCT user_id) AS users_reached
    FROM numbered_steps LEFT JOIN chains USING (funnel_name, place)
    GROUP BY ALL
)
SELECT *, round(1e3 * users_reached / nullif(lag(users_reached, 1, users_reached) OVER (
        PARTITION BY funnel_name ORDER BY step_num
    ), 0)) / 10 AS conversion_rate_pct
FROM counts
