SELECT
    ['rep_quarter', 'rep', 'quarter', 'total'][grouping(rep_name, quarter_label) + 1] AS level,
    rep_name, quarter_label,
    sum(revenue) AS total_revenue, sum(cell_margin) AS margin_as_written, {margin} AS margin_governed
FROM {sales_cells}
GROUP BY CUBE (rep_name, quarter_label)
ORDER BY rep_name, quarter_label
