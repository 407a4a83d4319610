WITH teams AS (
    SELECT territory, list(rep_id ORDER BY rep_id) AS reps FROM dim_sales_reps GROUP BY territory
)
SELECT
    order_id, customer_id, product_id,
    reps[(order_id % len(reps) + len(reps)) % len(reps) + 1] AS rep_id,
    order_date, quantity, list_price AS unit_price, discount_pct,
    round(net_price * quantity, 2)::DECIMAL(22, 2) AS revenue,
    (dim_products.cost * quantity)::DECIMAL(19, 2) AS cost,
    round((net_price - dim_products.cost) * quantity, 2)::DECIMAL(23, 2) AS profit,
    order_status
FROM fact_sales
JOIN dim_products USING (product_id)
JOIN dim_customers USING (customer_id)
JOIN LATERAL (SELECT list_price::DECIMAL(20, 2) * (1 - discount_pct) AS net_price) ON true
LEFT JOIN teams ON territory = if(region IN ('West', 'East'), region, 'Central')
WHERE order_date <= DATE '2025-12-31'
