SELECT
    fact_claims.*, date_trunc('month', claim_date)::DATE AS claim_month, year(claim_date)::INT AS claim_year,
    if(claim_status = 'Denied', claim_id, NULL) AS denied_id,
    if(is_readmission, claim_id, NULL) AS readmitted_id,
    if(length_of_stay_days > 0, claim_id, NULL) AS inpatient_id,
    if(procedure_category = 'Emergency', claim_id, NULL) AS emergency_id,
    dob, gender, ethnicity, insurance_type, plan_name, provider_name, specialty, title AS provider_title,
    cpt_code, procedure_name, procedure_category, is_surgical,
    facility_name, facility_type, region AS facility_region, dim_facilities.state AS facility_state,
    city AS facility_city
FROM fact_claims
LEFT JOIN dim_patients USING (patient_id)
LEFT JOIN (SELECT DISTINCT * FROM dim_providers) USING (provider_id)
LEFT JOIN dim_procedures USING (procedure_id)
LEFT JOIN dim_facilities USING (facility_id)
