SELECT
    facility_name, facility_city, claim_month,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT inpatient_id) AS inpatient_claims,
    count(DISTINCT readmitted_id) AS readmission_count, count(DISTINCT emergency_id) AS emergency_claims,
    sum(length_of_stay_days)::BIGINT AS total_los_days, sum(billed_amount) FILTER (is_surgical) AS surgical_revenue,
    total_los_days / nullif(inpatient_claims, 0) AS avg_length_of_stay,
    readmission_count / claim_count AS readmission_rate
FROM {claim_lines}
GROUP BY 1, 2, 3
