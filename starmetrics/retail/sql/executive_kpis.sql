SELECT
    sum(revenue) AS total_revenue, sum(profit) AS total_profit, coalesce(sum(orders), 0)::BIGINT AS order_count,
    sum(cell_margin) AS margin_as_written, {margin} AS margin_governed
FROM {sales_cells}
