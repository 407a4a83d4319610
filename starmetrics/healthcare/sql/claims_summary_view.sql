WITH aged AS (
    SELECT *, (claim_date - make_date(year(dob), 1, 1)) / 365.25 AS age
    FROM {claim_lines}
    LEFT JOIN {fiscal_days} ON date_key = claim_date
)
SELECT
    claim_month, claim_year, 'Q' || quarter || ' ' || year AS quarter_label, fiscal_year, month_name,
    procedure_category, is_surgical, specialty, facility_name, facility_type, facility_region, facility_state,
    gender, ethnicity, insurance_type, plan_name, {age_band} AS age_group, claim_status,
    sum(billed_amount) AS total_billed, sum(allowed_amount) AS total_allowed, sum(paid_amount) AS total_paid,
    sum(patient_responsibility) AS total_patient_responsibility,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT denied_id) AS denied_claims, count(DISTINCT readmitted_id) AS readmission_count,
    count(DISTINCT inpatient_id) AS inpatient_claims, sum(billed_amount) FILTER (is_surgical) AS surgical_revenue,
    count(DISTINCT emergency_id) AS emergency_claims, sum(length_of_stay_days)::BIGINT AS total_los_days
FROM aged
GROUP BY ALL
