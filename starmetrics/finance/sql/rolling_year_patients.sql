SELECT
    grid.facility_id, month, count(DISTINCT patient_id) AS unique_patients, sum(billed_amount) AS total_billed,
    total_billed / nullif(unique_patients, 0) AS revenue_per_patient
FROM {facility_months} AS grid
LEFT JOIN {dated_claims} AS claims
    ON claims.facility_id IS NOT DISTINCT FROM grid.facility_id
    AND claim_month BETWEEN month - INTERVAL 11 MONTH AND month
GROUP BY 1, 2
