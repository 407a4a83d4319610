SELECT max(claim_date) FROM fact_claims
