SELECT
    year, region,
    row_number() OVER (PARTITION BY year, region ORDER BY sum(revenue) DESC NULLS LAST, customer_id)::INT
        AS position,
    customer_id, customer_name, sum(revenue) AS total_revenue,
    sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY year, region), 0) AS revenue_share
FROM {wide_sales}
GROUP BY year, region, customer_id, customer_name
QUALIFY position <= 10
