SELECT tickets.* EXCLUDE (customer_id, resolved_at), customer_name
FROM fact_support_tickets_raw AS tickets
JOIN dim_customers USING (customer_id)
