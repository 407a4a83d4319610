WITH checked AS (
    SELECT
        *, claim_status IN ('Denied', 'Appealed') AS status_ok,
        insurance_type IN ('Employer', 'Individual') AS insurance_ok, facility_region = 'Coastal' AS region_ok
    FROM {claim_lines}
)
SELECT
    'claim_status' AS field, claim_status AS value, count(*) AS total_rows,
    count(*) FILTER (insurance_ok AND region_ok) AS matching_rows
FROM checked GROUP BY 2
UNION ALL
SELECT 'insurance_type', insurance_type, count(*), count(*) FILTER (status_ok AND region_ok)
FROM checked GROUP BY 2
UNION ALL
SELECT 'facility_region', facility_region, count(*), count(*) FILTER (status_ok AND insurance_ok)
FROM checked GROUP BY 2
UNION ALL
SELECT 'procedure_category', procedure_category, count(*), count(*) FILTER (status_ok AND insurance_ok AND region_ok)
FROM checked GROUP BY 2
