SELECT
    fact_claims.* EXCLUDE (patient_id, provider_id, procedure_id, facility_id, posted_at),
    patient_name, gender, insurance_type, plan_name, patients.state AS patient_state, provider_name, specialty,
    procedure_name, procedure_category, cpt_code, is_surgical, facility_name, facility_type,
    region AS facility_region
FROM fact_claims
JOIN {masked_patients} AS patients USING (patient_id)
JOIN (SELECT DISTINCT * FROM dim_providers) USING (provider_id)
JOIN dim_procedures USING (procedure_id)
JOIN dim_facilities USING (facility_id)
