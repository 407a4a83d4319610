WITH links(fact_table, key_column) AS (
    SELECT 'fact_sales', unnest(['customer_id', 'product_id', 'rep_id'])
    UNION ALL SELECT 'fact_support_tickets_raw', 'customer_id'
    UNION ALL SELECT 'fact_claims', unnest(['patient_id', 'provider_id', 'procedure_id', 'facility_id'])
), pointers(fact_table, key_column, id) AS (
    SELECT 'fact_sales', unnest(['customer_id', 'product_id', 'rep_id']), unnest([customer_id, product_id, rep_id])
    FROM fact_sales
    UNION ALL
    SELECT 'fact_support_tickets_raw', 'customer_id', customer_id FROM fact_support_tickets_raw
    UNION ALL
    SELECT
        'fact_claims', unnest(['patient_id', 'provider_id', 'procedure_id', 'facility_id']),
        unnest([patient_id, provider_id, procedure_id, facility_id])
    FROM fact_claims
), members(key_column, id) AS (
    SELECT 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'rep_id', rep_id FROM dim_sales_reps
    UNION ALL SELECT 'patient_id', patient_id FROM dim_patients
    UNION ALL SELECT 'provider_id', provider_id FROM dim_providers
    UNION ALL SELECT 'procedure_id', procedure_id FROM dim_procedures
    UNION ALL SELECT 'facility_id', facility_id FROM dim_facilities
), matches AS (
    SELECT key_column, id, count(*) AS copies FROM members GROUP BY ALL
)
SELECT
    fact_table, links.key_column,
    count(pointers.fact_table) AS fact_rows,
    count(pointers.fact_table) - count(id) AS null_rows,
    count(id) FILTER (copies IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (copies IS NULL) AS orphan_keys,
    (SELECT count(*) FROM matches AS own WHERE own.key_column = links.key_column AND own.copies > 1)
        AS repeated_keys,
    coalesce(sum(copies - 1), 0)::BIGINT AS extra_rows
FROM links
LEFT JOIN pointers USING (fact_table, key_column)
LEFT JOIN matches USING (key_column, id)
GROUP BY 1, 2
