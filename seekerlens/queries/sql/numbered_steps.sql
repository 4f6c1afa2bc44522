SELECT *, row_number() OVER (PARTITION BY funnel_name ORDER BY step_num) AS place FROM funnel_steps
