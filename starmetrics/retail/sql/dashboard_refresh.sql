WITH sales AS {wide_sales}, tickets AS {timed_tickets}
SELECT 'total_revenue' AS widget, NULL::VARCHAR AS label, sum(revenue) AS value FROM sales
UNION ALL SELECT 'total_profit', NULL, sum(profit) FROM sales
UNION ALL SELECT 'order_count', NULL, count(*) FROM sales
UNION ALL SELECT 'revenue_by_month', strftime(order_date, '%Y-%m'), sum(revenue) FROM sales GROUP BY 2
UNION ALL SELECT 'revenue_by_segment', customer_segment, sum(revenue) FROM sales GROUP BY 2
UNION ALL SELECT 'revenue_by_category', product_category, sum(revenue) FROM sales GROUP BY 2
UNION ALL SELECT 'revenue_by_rep', rep_name, sum(revenue) FROM sales GROUP BY 2
UNION ALL SELECT 'tickets_by_priority', priority, count(*) FROM tickets GROUP BY 2
UNION ALL SELECT 'tickets_by_month', strftime(created, '%Y-%m'), count(*) FROM tickets GROUP BY 2
