WITH earned AS (
    SELECT rep_id, year(order_date)::INT AS year, sum(revenue) FILTER (order_status = 'Completed') AS amount
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), quotas AS (
    SELECT rep_id, unnest((SELECT list(DISTINCT year) FROM earned)) AS year, annual_quota FROM dim_sales_reps
)
SELECT
    rep_id, year, coalesce(amount, 0) AS revenue_completed, annual_quota,
    revenue_completed - coalesce(annual_quota, 0) AS variance,
    revenue_completed / nullif(annual_quota, 0) AS attainment
FROM earned
FULL JOIN quotas USING (rep_id, year)
