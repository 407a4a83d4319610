SELECT year, count(*) FILTER (order_status = 'Completed' AND region IN ('West', 'East')) AS matching_rows
FROM {sales_cells}
GROUP BY year
