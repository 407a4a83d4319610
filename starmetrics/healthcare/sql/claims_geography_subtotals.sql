SELECT
    CASE grouping(facility_region, facility_state, facility_name)
        WHEN 0 THEN 'facility' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total'
    END AS level,
    facility_region, facility_state, facility_name, sum(billed_amount) AS total_billed,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT denied_id) / nullif(claim_count, 0) AS denial_rate,
    total_billed / nullif(unique_patients, 0) AS revenue_per_patient
FROM {claim_lines}
GROUP BY ROLLUP (facility_region, facility_state, facility_name)
