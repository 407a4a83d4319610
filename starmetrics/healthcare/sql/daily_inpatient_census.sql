WITH bed_days AS (
    SELECT facility_id, patient_id, claim_date + unnest(range(length_of_stay_days))::INT AS census_date
    FROM fact_claims
    WHERE claim_date IS NOT NULL AND patient_id IS NOT NULL AND length_of_stay_days > 0
)
SELECT
    facility_id, census_date, count(DISTINCT patient_id) AS inpatients, bed_count,
    inpatients / nullif(bed_count, 0) AS occupancy
FROM bed_days
JOIN dim_facilities USING (facility_id)
GROUP BY facility_id, census_date, bed_count
