WITH totals AS (
    SELECT
        claim_year, facility_region,
        sum(billed_amount) AS total_billed, sum(allowed_amount) AS total_allowed, sum(paid_amount) AS total_paid,
        sum(patient_responsibility) AS total_patient_responsibility,
        count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
        count(DISTINCT provider_id) AS unique_providers, sum(length_of_stay_days)::BIGINT AS total_los_days,
        count(DISTINCT denied_id) AS denied_claims, count(DISTINCT readmitted_id) AS readmission_count,
        count(DISTINCT inpatient_id) AS inpatient_claims,
        sum(billed_amount) FILTER (is_surgical) AS surgical_revenue,
        count(DISTINCT emergency_id) AS emergency_claims
    FROM {claim_lines}
    GROUP BY ALL
)
SELECT
    *,
    total_billed / claim_count AS avg_claim_value,
    total_paid / nullif(total_billed, 0) AS payment_rate,
    denied_claims / claim_count AS denial_rate,
    total_patient_responsibility / claim_count AS avg_patient_responsibility,
    total_los_days / nullif(inpatient_claims, 0) AS avg_length_of_stay,
    readmission_count / claim_count AS readmission_rate,
    total_billed / nullif(unique_patients, 0) AS revenue_per_patient
FROM totals
