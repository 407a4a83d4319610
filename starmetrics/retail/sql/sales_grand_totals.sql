SELECT
    sum(revenue) AS total_revenue, sum(profit) AS total_profit, sum(cost) AS total_cost,
    count(*) AS order_count, {order_value} AS avg_order_value, {margin} AS profit_margin,
    sum(revenue) FILTER (order_status = 'Completed') AS revenue_completed,
    sum(quantity)::BIGINT AS total_quantity
FROM {wide_sales}
