-- uses: funnel_user_steps
SELECT user_id, COLUMNS('^s\d$') FROM funnel_user_steps
