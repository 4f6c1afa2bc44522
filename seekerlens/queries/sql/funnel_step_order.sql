-- uses: funnel_user_steps
SELECT user_id, COLUMNS('^reached_') FROM funnel_user_steps
