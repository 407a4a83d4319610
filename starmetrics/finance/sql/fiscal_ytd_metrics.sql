WITH claims AS (
    SELECT *, 'FY' || (year(claim_date) + month(claim_date) // 10) AS fiscal_year
    FROM {dated_claims}
    LEFT JOIN dim_patients USING (patient_id)
)
SELECT
    periods.insurance_type, month, periods.fiscal_year, sum(billed_amount) AS ytd_billed,
    count(DISTINCT claim_id) AS ytd_claims, count(DISTINCT patient_id) AS ytd_patients,
    ytd_billed / nullif(ytd_patients, 0) AS ytd_revenue_per_patient
FROM (SELECT DISTINCT insurance_type, claim_month AS month, fiscal_year FROM claims) AS periods
JOIN claims
    ON claims.insurance_type IS NOT DISTINCT FROM periods.insurance_type
    AND claims.fiscal_year = periods.fiscal_year AND claim_month <= month
GROUP BY 1, 2, 3
