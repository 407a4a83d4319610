SELECT claim_id, claim_date, billed_amount, patient_name, insurance_type, provider_name, procedure_name, facility_name
FROM {claims_detail_view}
WHERE claim_date BETWEEN '2024-10-01' AND '2025-09-30' AND claim_status = 'Denied' AND is_surgical
