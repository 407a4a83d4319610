SELECT
    region, sum(orders)::BIGINT AS order_count, sum(revenue) AS total_revenue,
    avg(revenue / orders) AS avg_order_value_as_written, sum(revenue) / sum(orders) AS avg_order_value_governed
FROM {sales_cells}
GROUP BY region
