-- uses: retention_curves
SELECT cohort_week, cohort_size, rate[1] AS week1_retention, rate[2] AS week2_retention,
    rate[4] AS week4_retention, rate[8] AS week8_retention,
    CASE WHEN rate[4] >= 40 THEN 'Strong' WHEN rate[4] >= 20 THEN 'Moderate'
        WHEN rate[4] >= 10 THEN 'Weak' WHEN rate[4] < 10 THEN 'Critical'
        ELSE 'Insufficient Data' END AS retention_health,
    (round(10 * rate[1]) - round(10 * rate[4])) / 10 AS week1_to_week4_decay
FROM retention_curves
