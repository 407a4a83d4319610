SELECT
    order_date, product_category, rep_name,
    sum(revenue) AS total_revenue, sum(profit) AS total_profit, count(*) AS order_count
FROM {wide_sales}
GROUP BY ALL
