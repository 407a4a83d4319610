SELECT
    created_at, priority, status, count(*) AS ticket_count, {mean_hours} AS avg_resolution_hours,
    avg(csat_score) AS avg_csat, count(*) FILTER (status != 'Resolved') AS open_tickets
FROM fact_support_tickets_raw
GROUP BY ALL
