SELECT
    insurance_type, procedure_category,
    sum(billed_amount) AS total_billed, sum(patient_responsibility) AS total_patient_responsibility,
    count(DISTINCT denied_id) AS denied_claims, sum(paid_amount) / nullif(total_billed, 0) AS payment_rate,
    sum(length_of_stay_days) / nullif(count(DISTINCT inpatient_id), 0) AS avg_length_of_stay
FROM {claim_lines}
GROUP BY 1, 2
