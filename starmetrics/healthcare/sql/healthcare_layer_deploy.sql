SELECT
    patient_id, patient_name, ssn, dob, insurance_type,
    count(DISTINCT claim_id) AS claim_count, sum(billed_amount) AS total_billed
FROM {masked_patients}
LEFT JOIN {billed_submissions} USING (patient_id)
GROUP BY ALL
