-- uses: weekly_active_applicants
SELECT * EXCLUDE (recent), recent[-2] AS prev_week_count,
    round(1e3 * (recent[-1] - recent[-2]) / nullif(recent[-2], 0))::BIGINT / 10 AS wow_growth_pct,
    round(1e1 * list_sum(recent) / len(recent)) / 10 AS rolling_4w_avg
FROM (
    SELECT *, (list(weeks.weekly_active_applicants) OVER (ORDER BY event_week NULLS FIRST))[-4:]
        AS recent
    FROM weekly_active_applicants AS weeks
)
