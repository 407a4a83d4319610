WITH placed AS (SELECT *, row(claim_month, facility_id, claim_status) AS cell FROM {claim_lines})
SELECT
    claim_year, facility_region,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT row(cell, claim_id)) AS summed_claim_count,
    count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT row(cell, patient_id)) FILTER (patient_id IS NOT NULL) AS summed_unique_patients,
    summed_unique_patients / nullif(unique_patients, 0) AS patient_overcount
FROM placed
GROUP BY 1, 2
