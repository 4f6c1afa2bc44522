-- uses: user_summary
SELECT source_node, target_node, count(user_id) AS users
FROM (VALUES
    ('All Applicants', 'Ghosted', 1, [0, 1]),
    ('All Applicants', 'Not Ghosted', 0, [0, 1]),
    ('Ghosted', 'Churned (post-ghost)', 1, [1]),
    ('Ghosted', 'Retained (post-ghost)', 1, [0]),
    ('Not Ghosted', 'Churned (no ghost)', 0, [1]),
    ('Not Ghosted', 'Retained (no ghost)', 0, [0])
) AS edges (source_node, target_node, ghosted, churned)
LEFT JOIN user_summary ON did_apply = 1 AND is_ghosted = ghosted AND is_churned IN churned
GROUP BY ALL
