-- uses: of_log=key_figures of_log_and_feed=key_figures_with_deliveries
SELECT 'loaded' AS phase, * FROM of_log
UNION ALL
SELECT unnest(['merged', 'rebuilt']), * FROM of_log_and_feed
