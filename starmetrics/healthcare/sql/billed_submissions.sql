SELECT
    raw_claims.*, procedure_category, is_surgical,
    round(base_billed * coalesce(factor, 1) + coalesce(fee, 100), 2)::DECIMAL(18, 2) AS billed_amount
FROM raw_claims
JOIN dim_procedures USING (procedure_id)
LEFT JOIN (
    VALUES (true, NULL, 8, 5000), (false, 'Emergency', 3, 800), (false, 'Radiology', 1.5, 200), (false, 'Lab', 0.2, 20)
) AS tariffs(surgical, category, factor, fee)
    ON surgical = coalesce(is_surgical, false) AND (surgical OR category = procedure_category)
