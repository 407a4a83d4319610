WITH spends AS (
    SELECT
        year(claim_date)::INT AS claim_year, insurance_type, sum(billed_amount) AS spend,
        CASE WHEN spend < 1000 THEN 0 WHEN spend < 10000 THEN 1000 WHEN spend < 100000 THEN 10000 ELSE 100000 END AS band_from
    FROM fact_claims LEFT JOIN dim_patients USING (patient_id)
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id, claim_year, insurance_type
    HAVING spend > 0
)
SELECT
    claim_year, insurance_type, band_from, count(*) AS patients, sum(spend) AS total_billed,
    sum(spend) / sum(sum(spend)) OVER (PARTITION BY claim_year, insurance_type) AS billed_share,
    median(spend::DOUBLE) AS median_billed, stddev_samp(spend - lowest) AS stddev_billed
FROM (SELECT *, min(spend) OVER (PARTITION BY claim_year, insurance_type, band_from) AS lowest FROM spends)
GROUP BY claim_year, insurance_type, band_from
