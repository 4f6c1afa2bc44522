-- uses: log_and_feed raw_events=log_and_feed user_summary
FROM user_summary
JOIN (
    SELECT user_id,
        CASE count(delivery_id) WHEN 0 THEN 'carried' WHEN count(*) THEN 'new' ELSE 'updated' END
            AS change_type
    FROM stage_events
    GROUP BY user_id
) USING (user_id)
