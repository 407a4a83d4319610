SELECT
    provider_name, specialty, provider_title,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
    sum(billed_amount) AS total_billed, total_billed / claim_count AS avg_claim_value,
    total_billed / nullif(unique_patients, 0) AS revenue_per_patient,
    count(DISTINCT denied_id) / claim_count AS denial_rate,
    count(DISTINCT readmitted_id) / claim_count AS readmission_rate
FROM {claim_lines}
GROUP BY 1, 2, 3
