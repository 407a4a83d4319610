SELECT date_trunc('month', order_date)::DATE AS month, sum(revenue) AS total_revenue
FROM {wide_sales}
GROUP BY ALL
ORDER BY month
