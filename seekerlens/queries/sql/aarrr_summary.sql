-- uses: user_summary
WITH totals AS (
    SELECT count(*) AS acquired,
        sum(is_activated) AS activated,
        count(*) FILTER (days_since_signup >= 30 AND days_since_active <= 30) AS retained,
        count(*) FILTER (source = 'referral') AS referred,
        sum(150 * got_invite + 70 * job_applies + 30 * is_activated) AS dollars
    FROM user_summary
)
SELECT metric, value::DOUBLE AS value, description
FROM totals, LATERAL (
    VALUES ('Acquisition', acquired, 'Everybody who appears in the log'),
        ('Activation', activated, 'Have a complete profile and an application'),
        ('Retention', retained, 'Still around 30 or more days on'),
        ('Referral', referred, 'Brought in by another user'),
        ('Revenue', dollars, 'Summed lifetime value in whole dollars')
) AS metrics (metric, value, description)
