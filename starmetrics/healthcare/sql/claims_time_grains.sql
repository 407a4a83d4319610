SELECT
    grain, date_trunc(grain, claim_date)::DATE AS period_start, sum(billed_amount) AS total_billed,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT provider_id) AS unique_providers,
    total_billed / nullif(unique_patients, 0) AS revenue_per_patient
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM fact_claims)
GROUP BY 1, 2
