SELECT
    claim_year, insurance_type, plan_name,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT denied_id) AS denied_claims,
    sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
    denied_claims / claim_count AS denial_rate, total_paid / nullif(total_billed, 0) AS payment_rate,
    sum(patient_responsibility) / claim_count AS avg_patient_responsibility
FROM {claim_lines}
GROUP BY 1, 2, 3
