SELECT
    count(*) AS open_tickets_as_written,
    (SELECT count(*) FROM fact_support_tickets_raw WHERE status != 'Resolved') AS open_tickets_governed,
    sum(avg_csat) AS avg_csat_as_written,
    (SELECT avg(csat_score) FROM fact_support_tickets_raw) AS avg_csat_governed,
    sum(avg_resolution_hours)::DOUBLE AS avg_hours_as_written,
    (SELECT sum(resolution_hours) / count(resolution_hours) FROM fact_support_tickets_raw) AS avg_hours_governed
FROM {support_dataset}
