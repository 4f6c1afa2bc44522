-- uses: north_star_trend
SELECT max(event_week) AS latest_week,
    last(weekly_active_applicants ORDER BY event_week NULLS FIRST) AS latest_count,
    last(wow_growth_pct ORDER BY event_week NULLS FIRST) AS latest_wow_pct,
    max(weekly_active_applicants) AS peak_count,
    floor(avg(weekly_active_applicants))::BIGINT AS avg_count
FROM north_star_trend
