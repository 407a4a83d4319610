WITH winners AS (
    SELECT DISTINCT ON (claim_id) * FROM {billed_submissions} ORDER BY claim_id, received_at DESC
), merged AS (
    SELECT *, 'kept' AS origin FROM fact_claims WHERE claim_id NOT IN (SELECT claim_id FROM winners)
    UNION ALL BY NAME
    SELECT *, if(claim_id IN (SELECT claim_id FROM fact_claims), 'updated', 'inserted') AS origin FROM winners
)
SELECT claim_id, patient_id, provider_id, procedure_id, facility_id, claim_date, claim_status, billed_amount, origin
FROM merged
