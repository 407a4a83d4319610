SELECT
    facility_id,
    unnest((SELECT generate_series(min(claim_month), max(claim_month), INTERVAL 1 MONTH) FROM {dated_claims}))
        ::DATE AS month
FROM (SELECT DISTINCT facility_id FROM {dated_claims})
