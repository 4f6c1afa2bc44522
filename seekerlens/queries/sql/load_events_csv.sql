-- uses: export_fields
SELECT picked[1] AS event_id, picked[2] AS user_id, picked[3] AS event_type,
    picked[4] AS created_at, picked[5] AS device, picked[6] AS city, picked[7] AS source
FROM (
    SELECT [
        record.fields[len(head.fields) + 1 - list_position(list_reverse(head.fields), name)]
        FOR name IN head.wanted
    ] AS picked
    FROM export_fields AS head JOIN export_fields AS record USING (file_id)
    WHERE head.line_no = 1 AND record.line_no <> 1 AND list_has_all(head.fields, head.wanted)
)
