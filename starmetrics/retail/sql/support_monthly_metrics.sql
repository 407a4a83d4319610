SELECT
    date_trunc('month', created)::DATE AS month, count(*) AS ticket_count, {mean_hours} AS avg_resolution_hours,
    avg(csat_score) AS avg_csat, count(*) FILTER (status != 'Resolved') AS open_tickets
FROM {timed_tickets}
GROUP BY ALL
