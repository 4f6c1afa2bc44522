-- uses: user_activity
SELECT *, if(total_events >= 10, 'high', if(total_events >= 3, 'medium', 'low'))
    AS engagement_segment
FROM user_activity
