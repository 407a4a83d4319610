WITH totals AS (
    SELECT
        date_trunc('month', claim_date)::DATE AS claim_month, facility_id,
        sum(billed_amount)::DOUBLE AS billed, sum(paid_amount)::DOUBLE AS paid,
        count(DISTINCT claim_id) AS claims, count(DISTINCT patient_id) AS patients
    FROM fact_claims
    GROUP BY ALL
)
SELECT
    claim_month, facility_id,
    unnest(['total_billed', 'total_paid', 'claim_count', 'unique_patients', 'payment_rate']) AS metric,
    unnest(['Total Billed', 'Total Paid', 'Claim Count', 'Unique Patients', 'Payment Rate']) AS display_name,
    unnest(['currency', 'currency', 'number', 'number', 'percentage']) AS format_type,
    unnest([
        'What was charged, net of reversals.',
        'What payers have paid.',
        'Claims, each counted once however many lines it has.',
        'Patient records with at least one claim.',
        'The fraction of the charges that payers have paid.'
    ]) AS definition,
    unnest([billed, paid, claims, patients, paid / nullif(billed, 0)]) AS value
FROM totals
