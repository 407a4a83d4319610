WITH rated AS (
    -- 1050 is a multiple of every modulus below.
    SELECT *, (claim_id % 1050 + 1050)::INT AS k, billed_amount::DECIMAL(24, 2) * 0.01 AS one_percent
    FROM {billed_submissions}
)
SELECT
    claim_id, patient_id, provider_id, procedure_id, facility_id, claim_date, claim_status, billed_amount,
    round(one_percent * (60 + 17 * k % 30), 2) AS allowed_amount,
    if(
        claim_status IN ('Denied', 'Pending', 'Under Review'),
        0,
        round(one_percent * (60 + 17 * k % 30) * (75 + 23 * k % 25) * 0.01, 2)
    ) AS paid_amount,
    round(one_percent * if(claim_status = 'Denied', 100, 5 + 11 * k % 15), 2) AS patient_responsibility,
    primary_diagnosis_code,
    if(is_surgical, 1 + k % 7, if(procedure_category = 'Inpatient', 1 + k % 5, 0)) AS length_of_stay_days,
    is_readmission
FROM rated
