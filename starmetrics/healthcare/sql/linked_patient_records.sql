WITH RECURSIVE identities AS (
    SELECT patient_id, replace(ssn, '-', '') AS identity
    FROM dim_patients
    WHERE regexp_full_match(identity, '[0-9]{9}') AND identity != '000000000'
    UNION ALL
    SELECT
        patient_id,
        dob || ' ' || translate(patient_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM dim_patients
    WHERE dob IS NOT NULL AND patient_name != ''
), spokes AS (
    SELECT patient_id, min(patient_id) OVER (PARTITION BY identity) AS hub FROM identities
), links(a, b) AS (
    SELECT patient_id, hub FROM spokes UNION SELECT hub, patient_id FROM spokes
), reached(origin, patient_id) AS (
    SELECT patient_id, patient_id FROM dim_patients WHERE patient_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = patient_id WHERE b > origin
), records AS (
    SELECT patient_id, min(origin) AS person_id FROM reached GROUP BY patient_id
)
SELECT
    patient_id, person_id, count(*) OVER (PARTITION BY person_id) AS person_records,
    sum(billed) OVER (PARTITION BY person_id) AS person_billed
FROM records
LEFT JOIN (SELECT patient_id, sum(billed_amount) AS billed FROM fact_claims GROUP BY 1) USING (patient_id)
