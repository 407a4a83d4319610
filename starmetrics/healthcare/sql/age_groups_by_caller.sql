WITH aged AS (
    SELECT 'admin' AS caller, floor((claim_date - dob) / 365.25) AS age, * FROM {claim_lines}
    UNION ALL
    SELECT 'analyst', floor((claim_date - make_date(year(dob), 1, 1)) / 365.25), * FROM {claim_lines}
)
SELECT
    caller, {age_band} AS age_group, sum(billed_amount) AS total_billed,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients
FROM aged
GROUP BY ALL
