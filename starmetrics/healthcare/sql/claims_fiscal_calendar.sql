SELECT *, (SELECT count(DISTINCT claim_id) FROM fact_claims WHERE claim_date = date_key) AS claim_count
FROM {fiscal_days}
