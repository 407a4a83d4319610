WITH roles AS (
    SELECT
        *,
        unnest(['admit', 'discharge', 'posting']) AS date_role,
        unnest([claim_date, claim_date + if(length_of_stay_days > 0, length_of_stay_days, 0), posted_at::DATE])
            AS day
    FROM fact_claims
)
SELECT
    date_role, date_trunc('month', day)::DATE AS month, facility_id,
    sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients
FROM roles
GROUP BY ALL
