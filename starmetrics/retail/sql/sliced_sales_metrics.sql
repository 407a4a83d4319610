SELECT product_category, sum(revenue) AS total_revenue, count(*) AS order_count, {margin} AS profit_margin
FROM {wide_sales}
WHERE year = 2025 AND territory IN ('West', 'Central') AND customer_segment IN ('Corporate', 'Midsize')
GROUP BY ALL
