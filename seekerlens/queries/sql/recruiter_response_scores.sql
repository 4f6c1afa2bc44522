-- uses: applications
SELECT recruiter_id, count(DISTINCT job_id) AS postings, count(status) AS applications,
    count(*) FILTER (status = 'answered') AS answered,
    count(*) FILTER (status = 'ghosted') AS ghosted,
    count(*) FILTER (status = 'waiting') AS waiting,
    count(*) FILTER (wait_seconds <= 72 * 3600) AS answered_72h,
    count(*) FILTER (wait_seconds <= 168 * 3600) AS answered_7d,
    round(1e3 * answered / nullif(count(status), 0)) / 1e3 AS response_rate,
    round(10 * sum(wait_seconds) / (3600 * answered)) / 10 AS avg_hours_to_answer,
    round(10 * median(wait_seconds) / 3600) / 10 AS median_hours_to_answer
FROM job_postings
LEFT JOIN applications USING (job_id, recruiter_id)
WHERE recruiter_id IS NOT NULL
GROUP BY recruiter_id
