-- uses: time_to_convert
SELECT user_id, transition, minutes
FROM (
    UNPIVOT (FROM time_to_convert WHERE mins_session_to_signup > 0)
    ON COLUMNS('^mins_') INTO NAME transition VALUE minutes
)
QUALIFY 100 * (rank() OVER (PARTITION BY transition ORDER BY minutes) - 1)
    <= 95 * (count(*) OVER (PARTITION BY transition) - 1)
