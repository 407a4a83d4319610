SELECT DISTINCT ON (claim_id)
    * EXCLUDE (primary_diagnosis_code, is_readmission),
    count(DISTINCT received_at) OVER (PARTITION BY claim_id) AS versions
FROM raw_claims
WHERE base_billed IS NOT NULL AND procedure_id IN (SELECT procedure_id FROM dim_procedures)
ORDER BY claim_id, received_at DESC
