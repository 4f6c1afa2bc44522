-- uses: north_star_headline kpi_summary platform_health
SELECT headline.*, (SELECT total_users FROM kpi_summary) AS total_users,
    health.* EXCLUDE (health_score, health_band, relevance_band), health_score
FROM north_star_headline AS headline POSITIONAL JOIN platform_health AS health
