WITH spans AS (
    SELECT span, ({latest_day} - to_months(back))::DATE AS span_end
    FROM (VALUES ('current', 0), ('prior_month', 1), ('prior_year', 12)) AS offsets(span, back)
)
SELECT
    span, region AS facility_region, date_trunc('month', span_end)::DATE AS span_start, span_end,
    sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT claim_id) FILTER (claim_status = 'Denied') / claim_count AS denial_rate
FROM fact_claims
JOIN spans ON claim_date BETWEEN date_trunc('month', span_end) AND span_end
LEFT JOIN dim_facilities USING (facility_id)
GROUP BY span, region, span_end
