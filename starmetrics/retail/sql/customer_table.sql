SELECT customer_name, revenue AS total_revenue, orders AS order_count, cell_margin AS profit_margin
FROM {sales_cells}
