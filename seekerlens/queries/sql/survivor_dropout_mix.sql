-- uses: funnel_depths
SELECT *, round(1e3 * survivors / nullif(sum(survivors) OVER same, 0)) / 10 AS survivor_share_pct,
    round(1e3 * dropouts / nullif(sum(dropouts) OVER same, 0)) / 10 AS dropout_share_pct
FROM (
    SELECT dimension, value, count(*) FILTER (depth = 6) AS survivors,
        count(*) FILTER (depth < 6) AS dropouts
    FROM (
        SELECT depth, unnest(['device', 'source']) AS dimension, unnest([device, source]) AS value
        FROM funnel_depths
        WHERE depth >= 1
    )
    GROUP BY ALL
)
WINDOW same AS (PARTITION BY dimension)
