WITH summary AS (
    SELECT claim_year, insurance_type, sum(billed_amount) AS billed, sum(paid_amount) AS paid
    FROM {claim_lines}
    GROUP BY claim_year, claim_month, facility_id, insurance_type, claim_status
)
SELECT
    claim_year, insurance_type, count(*) AS summary_rows, sum(billed) AS total_billed, sum(paid) AS total_paid,
    total_billed / count(billed) AS mean_summary_billed, total_paid / nullif(total_billed, 0) AS payment_rate
FROM summary
GROUP BY 1, 2
