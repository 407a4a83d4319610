WITH sales AS (
    SELECT customer_id, count(*) AS orders, sum(revenue) AS total_revenue, {margin} AS profit_margin
    FROM fact_sales
    GROUP BY ALL
), support AS (
    SELECT
        customer_id, count(*) AS tickets, count(*) FILTER (status != 'Resolved') AS unresolved,
        avg(csat_score) AS avg_csat
    FROM fact_support_tickets_raw
    GROUP BY ALL
)
SELECT
    customer_id, customer_name, segment AS customer_segment,
    coalesce(orders, 0) AS order_count, total_revenue, profit_margin,
    coalesce(tickets, 0) AS ticket_count, coalesce(unresolved, 0) AS open_tickets, avg_csat
FROM dim_customers
LEFT JOIN sales USING (customer_id)
LEFT JOIN support USING (customer_id)
