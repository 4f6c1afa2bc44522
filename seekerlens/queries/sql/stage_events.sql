WITH pieces AS (
    SELECT *, regexp_extract(
        created_at,
        '^(\d{4}-\d{2}-\d{2})'
        || '(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?'
        || '(?:Z|([+-])(0\d|1[0-4]):([0-5]\d))?)?$',
        ['day', 'hh', 'mm', 'ss', 'sign', 'zone_hh', 'zone_mm']
    ) AS p
    FROM raw_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL
        AND event_type IS NOT NULL AND created_at IS NOT NULL
), typed AS (
    SELECT * EXCLUDE (p, capitals) REPLACE (
        translate(trim(event_type, ' '), capitals, lower(capitals)) AS event_type,
        translate(trim(device, ' '), capitals, lower(capitals)) AS device,
        translate(trim(source, ' '), capitals, lower(capitals)) AS source,
        if(p.day >= '0001', try_cast(p.day AS DATE), NULL) + to_seconds(
            3600 * ('0' || p.hh)::INT + 60 * ('0' || p.mm)::INT + ('0' || p.ss)::INT
            + if(p.sign = '-', 60, -60) * (60 * ('0' || p.zone_hh)::INT + ('0' || p.zone_mm)::INT)
        ) AS created_at
    )
    FROM (SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals FROM pieces)
)
SELECT *, created_at::DATE AS event_date, strftime(created_at, '%Y-%W') AS event_week,
    strftime(created_at, '%Y-%m') AS event_month
FROM typed
