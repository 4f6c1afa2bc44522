-- uses: user_summary
FROM user_summary WHERE job_applies > 0 AND days_since_signup >= 90
