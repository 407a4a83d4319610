SELECT
    fiscal_year, fiscal_quarter, 'Q' || quarter || ' ' || year AS quarter_label,
    sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
    total_paid / nullif(total_billed, 0) AS payment_rate
FROM fact_claims
LEFT JOIN {fiscal_days} ON date_key = claim_date
GROUP BY 1, 2, 3
