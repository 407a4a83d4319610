SELECT
    order_date, product_category, rep_name,
    sum(revenue) AS total_revenue, sum(profit) AS total_profit, count(*) AS order_count,
    max(CASE WHEN loaded_at < '2025-07-01' THEN 1 WHEN loaded_at < '2025-12-01' THEN 2 ELSE 3 END) AS last_load
FROM {wide_sales}
GROUP BY ALL
