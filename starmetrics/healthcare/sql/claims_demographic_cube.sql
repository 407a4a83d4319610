SELECT
    grouping(gender, ethnicity, insurance_type, procedure_category)::INT AS rolled_up,
    gender, ethnicity, insurance_type, procedure_category, sum(billed_amount) AS total_billed,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT denied_id) / nullif(claim_count, 0) AS denial_rate
FROM {claim_lines}
GROUP BY CUBE (gender, ethnicity, insurance_type, procedure_category)
