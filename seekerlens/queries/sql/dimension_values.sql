-- uses: funnel_first_touch
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY value NULLS FIRST)::INT AS position, value
FROM (
    SELECT 'device' AS dimension, device AS value FROM funnel_first_touch
    UNION
    SELECT 'source', source FROM funnel_first_touch
)
