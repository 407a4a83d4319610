SELECT
    order_date, order_status, product_name, product_category, rep_name, territory, customer_name,
    customer_segment, region, year, quarter, year || ' Q' || quarter AS quarter_label,
    sum(revenue) AS revenue, sum(profit) AS profit, count(*) AS orders,
    {margin} AS cell_margin, {order_value} AS cell_order_value,
    sum(revenue) FILTER (order_status = 'Completed') AS completed, sum(quantity)::BIGINT AS units
FROM {wide_sales}
GROUP BY ALL
