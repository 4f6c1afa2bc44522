-- The non-empty lines of the exports as lists of fields, beside the names that a header must have.
SELECT file_id, line_no,
    ['event_id', 'user_id', 'event_type', 'created_at', 'device', 'city', 'source'] AS wanted,
    [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM export_lines
WHERE line_text <> ''
