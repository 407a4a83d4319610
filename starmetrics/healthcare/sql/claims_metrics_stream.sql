SELECT
    claim_month, facility_id, sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT denied_id) / claim_count AS denial_rate
FROM {claim_lines}
GROUP BY 1, 2
