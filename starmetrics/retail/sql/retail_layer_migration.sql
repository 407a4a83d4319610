SELECT
    stage, date_trunc('month', order_date)::DATE AS month, product_category,
    count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity, sum(revenue) AS total_revenue
FROM (SELECT *, unnest(['before', 'after']) AS stage FROM {wide_sales})
WHERE stage = 'after' OR loaded_at < TIMESTAMP '2025-07-01'
GROUP BY ALL
