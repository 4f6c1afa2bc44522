-- uses: timed_events user_ltv
SELECT cohort_week, k AS week_number, count(*) AS cohort_size, sum(worth)::DOUBLE AS cumulative_ltv,
    sum(estimated_cac_usd) AS total_cac, cumulative_ltv >= total_cac AS paid_back
FROM (
    SELECT cohort_week, k, user_id, list(if(week_number <= k, event_type, '')) AS kinds,
        70 * len([kind FOR kind IN kinds IF kind = 'job_apply'])
        + 150 * ('interview_invite' IN kinds)::INT
        + 30 * list_has_all(kinds, ['profile_complete', 'job_apply'])::INT AS worth
    FROM (SELECT *, unnest(range(12))::INT AS k FROM timed_events)
    GROUP BY cohort_week, k, user_id
)
JOIN user_ltv USING (user_id)
GROUP BY cohort_week, k
