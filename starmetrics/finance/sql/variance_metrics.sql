WITH actuals AS (
    SELECT
        struct_pack(month := date_trunc('month', claim_date)::DATE, facility_id, procedure_category) AS cell,
        sum(billed_amount) AS actual
    FROM fact_claims
    LEFT JOIN dim_procedures USING (procedure_id)
    GROUP BY cell
), budgets AS (
    SELECT
        struct_pack(month := date_trunc('month', budget_month)::DATE, facility_id, procedure_category) AS cell,
        sum(budget_amount) AS budget
    FROM fact_financial_budget
    GROUP BY cell
)
SELECT
    cell.month, cell.facility_id, cell.procedure_category, actual, budget,
    coalesce(actual, 0) - coalesce(budget, 0) AS variance, variance / nullif(budget, 0) AS variance_ratio
FROM actuals
FULL JOIN budgets USING (cell)
