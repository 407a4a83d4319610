SELECT *
FROM (
    VALUES
        ('dim_customers', (SELECT count(*) FROM dim_customers)),
        ('dim_products', (SELECT count(*) FROM dim_products)),
        ('dim_sales_reps', (SELECT count(*) FROM dim_sales_reps)),
        ('fact_sales', (SELECT count(*) FROM fact_sales)),
        ('fact_support_tickets_raw', (SELECT count(*) FROM fact_support_tickets_raw)),
        ('dim_patients', (SELECT count(*) FROM dim_patients)),
        ('dim_providers', (SELECT count(*) FROM dim_providers)),
        ('dim_procedures', (SELECT count(*) FROM dim_procedures)),
        ('dim_facilities', (SELECT count(*) FROM dim_facilities)),
        ('fact_claims', (SELECT count(*) FROM fact_claims))
) AS counts(tbl, cnt)
