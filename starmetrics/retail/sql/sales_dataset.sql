SELECT * RENAME (
    revenue AS total_revenue, profit AS total_profit, orders AS order_count, cell_margin AS profit_margin,
    cell_order_value AS avg_order_value, completed AS revenue_completed, units AS total_quantity
)
FROM {sales_cells}
