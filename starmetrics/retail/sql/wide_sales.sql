SELECT
    fact_sales.*, product_name, category AS product_category, product_type, list_price,
    rep_name, territory, title AS rep_title, customer_name, segment AS customer_segment, region, city, state,
    monthname(order_date) AS month_name, quarter(order_date)::INT AS quarter, year(order_date)::INT AS year,
    dayofweek(order_date)::INT + 1 AS day_of_week
FROM fact_sales
JOIN dim_products USING (product_id)
JOIN dim_sales_reps USING (rep_id)
JOIN dim_customers USING (customer_id)
WHERE year(order_date) BETWEEN 2023 AND 2025
