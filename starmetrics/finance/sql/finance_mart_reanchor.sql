WITH entries AS (
    SELECT facility_id, claim_date AS day, billed_amount AS billed, true AS is_claim FROM fact_claims
    UNION ALL BY NAME
    SELECT facility_id, budget_month AS day, budget_amount AS budget, false AS is_claim FROM fact_financial_budget
), anchored AS (
    SELECT *, last_day(day) = last_day(as_of_date) AS in_month
    FROM (SELECT *, unnest([DATE '2025-06-15', DATE '2024-02-29']) AS as_of_date FROM entries)
)
SELECT
    as_of_date, facility_id, coalesce(sum(billed) FILTER (in_month), 0) AS mtd_billed,
    round(100 * mtd_billed * day(last_day(as_of_date)) / day(as_of_date))::DECIMAL(30, 0) * 0.01 AS projected_billed,
    coalesce(sum(budget), 0) AS month_budget, mtd_billed - month_budget AS variance,
    coalesce(sum(billed), 0) AS ytd_billed
FROM anchored
WHERE if(is_claim, day BETWEEN date_trunc('year', as_of_date) AND as_of_date, in_month)
GROUP BY as_of_date, facility_id
