-- uses: weekly_growth_accounting
WITH RECURSIVE weeks AS (
    SELECT *, sum(new_users) OVER (ORDER BY week_start) - active_users AS idle_users
    FROM weekly_growth_accounting
    QUALIFY week_start < max(week_start) OVER ()
), rates AS (
    SELECT coalesce(sum(later.retained_users) / nullif(sum(weeks.active_users), 0), 0) AS stay,
        coalesce(sum(later.returning_users) / nullif(sum(weeks.idle_users), 0), 0) AS comeback,
        (SELECT avg(new_users) FROM (FROM weeks ORDER BY week_start DESC LIMIT 4)) AS intake
    FROM weeks JOIN weeks AS later ON later.week_start = weeks.week_start + 7
), projection (weeks_ahead, week_start, projected_active, projected_idle) AS (
    SELECT 0, week_start, active_users::DOUBLE, idle_users::DOUBLE
    FROM (FROM weeks ORDER BY week_start DESC LIMIT 1)
    UNION ALL
    SELECT weeks_ahead + 1, week_start + 7,
        stay * projected_active + comeback * projected_idle + intake,
        (1 - stay) * projected_active + (1 - comeback) * projected_idle
    FROM projection JOIN rates ON weeks_ahead < 12
)
FROM projection WHERE weeks_ahead > 0
