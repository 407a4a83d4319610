SELECT *, date_trunc('month', claim_date)::DATE AS claim_month FROM fact_claims WHERE claim_date IS NOT NULL
