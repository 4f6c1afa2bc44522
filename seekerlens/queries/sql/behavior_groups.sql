-- uses: user_activity
SELECT user_id, CASE
        WHEN did_apply = 0 THEN 'Never Applied'
        WHEN did_profile = 0 THEN 'Applied but Not Activated'
        WHEN got_invite = 0 THEN 'Activated but Ghosted'
        ELSE 'Activated & Responded'
    END AS behavior_group
FROM user_activity
