-- uses: load_events_csv raw_events=load_events_csv mart_row_counts
FROM mart_row_counts
UNION ALL
SELECT 'raw_events', count(*) FROM load_events_csv
