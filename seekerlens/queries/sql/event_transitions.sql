-- uses: journeys
SELECT *, round(1e3 * moves / sum(moves) OVER (PARTITION BY from_type)) / 10 AS share_pct
FROM (
    SELECT from_type, to_type, count(*) AS moves, count(DISTINCT user_id) AS users
    FROM (SELECT user_id, unnest(journey) AS from_type,
        unnest(journey[2:]) AS to_type FROM journeys)
    WHERE to_type IS NOT NULL
    GROUP BY ALL
)
