-- uses: time_to_convert_trimmed
WITH spans AS (
    SELECT transition, tenths, min(tenths) OVER same AS low, max(tenths) OVER same - low AS span
    FROM (SELECT transition, round(10 * minutes)::BIGINT AS tenths FROM time_to_convert_trimmed)
    WINDOW same AS (PARTITION BY transition)
)
SELECT transition, bin, (40 * low + (bin - 1) * span) / 400 AS bin_lo,
    (40 * low + bin * span) / 400 AS bin_hi, count(*) AS users
FROM (SELECT *, least(1 + 40 * (tenths - low) // greatest(span, 1), 40)::INT AS bin FROM spans)
GROUP BY ALL
