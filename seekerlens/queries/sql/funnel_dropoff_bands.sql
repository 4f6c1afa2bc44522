-- uses: funnel_metrics funnel_report
SELECT funnel_metrics.*, severity, waterfall_band
FROM funnel_metrics
LEFT JOIN (FROM funnel_report WHERE device_filter = 'All' AND source_filter = 'All')
    USING (step_num)
