WITH tickets AS (
    SELECT customer_id, bool_or(status = 'Resolved') AS resolved
    FROM fact_support_tickets_raw
    GROUP BY customer_id, ticket_id
)
SELECT
    customer_id, count(*) AS ticket_count, count(*) FILTER (resolved) AS resolved_tickets,
    count(*) FILTER (NOT resolved) AS open_tickets
FROM tickets
GROUP BY customer_id
