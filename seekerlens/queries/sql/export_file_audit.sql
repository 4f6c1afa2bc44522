-- uses: export_fields
SELECT file, records, len(missing) = 0 AS accepted,
    coalesce(array_to_string(missing, ', '), '') AS missing_columns
FROM (
    SELECT file_id::VARCHAR AS file, count(*) FILTER (line_no <> 1) AS records,
        coalesce(any_value(fields) FILTER (line_no = 1), []) AS names
    FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN export_fields USING (file_id)
    GROUP BY file_id
), LATERAL (
    SELECT [
        name
        FOR name IN ['event_id', 'user_id', 'event_type', 'created_at', 'device', 'city', 'source']
        IF name NOT IN names
    ] AS missing
)
