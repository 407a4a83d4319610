SELECT
    cpt_code, procedure_name, primary_diagnosis_code,
    sum(billed_amount) AS total_billed, sum(allowed_amount) AS total_allowed, sum(paid_amount) AS total_paid,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT provider_id) AS unique_providers,
    total_billed / claim_count AS avg_claim_value, total_paid / nullif(total_billed, 0) AS payment_rate
FROM {claim_lines}
GROUP BY 1, 2, 3
