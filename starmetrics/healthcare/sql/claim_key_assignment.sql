SELECT
    claim_id,
    ['Paid', 'Denied', 'Pending', 'Under Review', 'Appealed'][
        list_position([7 * k % 100 < bound FOR bound IN [70, 82, 92, 97, 100]], true)
    ] AS claim_status,
    41 * k % 100 < 5 AS is_readmission, k % 15 + 1 AS provider_slot, k % 25 + 1 AS procedure_slot,
    DATE '2022-01-01' + 3 * k % 1461 AS claim_date
-- 146100 is a multiple of every modulus above.
FROM (SELECT DISTINCT claim_id, (claim_id % 146100 + 146100)::INT AS k FROM raw_claims)
