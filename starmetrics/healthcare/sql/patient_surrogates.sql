SELECT
    patient_id, 'Patient ' || patient_id AS patient_name,
    printf('%d-%d-%d', (7 * k + 100) % 900 + 100, (13 * k + 10) % 90 + 10, (31 * k + 1000) % 9000 + 1000) AS ssn,
    DATE '1930-01-01' + 397 * k % 28000 AS dob, DATE '2020-01-01' + 53 * k % 1400 AS enrollment_date,
    gender, ethnicity, insurance_type, plan_name, state
-- 252000 is a multiple of every modulus above.
FROM (SELECT *, (patient_id % 252000 + 252000)::INT AS k FROM dim_patients)
