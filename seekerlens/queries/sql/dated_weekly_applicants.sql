-- uses: weekly_active_applicants
FROM weekly_active_applicants WHERE event_week IS NOT NULL
