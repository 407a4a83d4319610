WITH entries AS (
    SELECT facility_id, claim_date AS day, billed_amount AS billed FROM fact_claims
    UNION ALL BY NAME
    SELECT facility_id, budget_month AS day, budget_amount AS budget FROM fact_financial_budget
)
SELECT
    facility_id, as_of_date, coalesce(sum(billed), 0) AS mtd_billed,
    round(100 * mtd_billed * days_in_month / days_elapsed)::DECIMAL(30, 0) * 0.01 AS projected_billed,
    coalesce(sum(budget), 0) AS month_budget, projected_billed - month_budget AS projected_variance
FROM entries
JOIN {reporting_period} ON day BETWEEN month_start AND month_end
GROUP BY facility_id, as_of_date, days_in_month, days_elapsed
