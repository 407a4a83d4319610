SELECT
    year(order_date)::INT AS year,
    CASE
        WHEN (product_id IN (SELECT product_id FROM dim_products)) IS NOT TRUE THEN 'no_product'
        WHEN (rep_id IN (SELECT rep_id FROM dim_sales_reps)) IS NOT TRUE THEN 'no_rep'
        WHEN (customer_id IN (SELECT customer_id FROM dim_customers)) IS NOT TRUE THEN 'no_customer'
        WHEN (year(order_date) IN (2023, 2024, 2025)) IS NOT TRUE THEN 'no_calendar_day'
        ELSE 'kept'
    END AS outcome,
    count(*) AS order_count, sum(revenue) AS total_revenue, sum(profit) AS total_profit
FROM fact_sales
GROUP BY 1, 2
