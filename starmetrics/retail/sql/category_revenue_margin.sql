SELECT product_category, sum(revenue) AS total_revenue, {margin} AS profit_margin
FROM {wide_sales}
GROUP BY ALL
