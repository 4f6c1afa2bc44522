-- uses: kpi_summary
-- The cast removes binary noise, so that an exact half is rounded as one.
SELECT round((
        0.35 * activation_rate_pct + 0.30 * (100 - ghosting_rate_pct)
        + 0.25 * (100 - churn_rate_pct) + 10 * avg_relevance_score
    )::DECIMAL(18, 3), 1)::DOUBLE AS health_score,
    COLUMNS('_rate_pct$|^avg_'),
    CASE WHEN health_score >= 65 THEN 'good' WHEN health_score >= 45 THEN 'fair'
        WHEN health_score < 45 THEN 'poor' END AS health_band,
    CASE WHEN avg_relevance_score >= 0.6 THEN 'good' WHEN avg_relevance_score >= 0.3 THEN 'fair'
        WHEN avg_relevance_score < 0.3 THEN 'poor' END AS relevance_band
FROM kpi_summary
