SELECT
    rank() OVER (ORDER BY created_at DESC NULLS LAST) AS position,
    ticket_id, customer_name, * EXCLUDE (ticket_id, customer_name, created_at), created_at
FROM {support_detail_view}
ORDER BY position
