SELECT
    procedure_category, as_of_date,
    sum(billed_amount) AS mtd_billed, sum(allowed_amount) AS mtd_allowed, sum(paid_amount) AS mtd_paid,
    round(100 * mtd_billed * days_in_month / days_elapsed)::DECIMAL(30, 0) * 0.01 AS projected_billed,
    round(100 * mtd_allowed * days_in_month / days_elapsed)::DECIMAL(30, 0) * 0.01 AS projected_allowed,
    round(100 * mtd_paid * days_in_month / days_elapsed)::DECIMAL(30, 0) * 0.01 AS projected_paid
FROM fact_claims
JOIN {reporting_period} ON claim_date BETWEEN month_start AND month_end
LEFT JOIN dim_procedures USING (procedure_id)
GROUP BY procedure_category, as_of_date, days_in_month, days_elapsed
