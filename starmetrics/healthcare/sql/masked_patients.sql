SELECT * REPLACE (
    left(patient_name, 1) || '****' || coalesce(' ' || string_split(patient_name, ' ')[2], '') AS patient_name,
    '***-**-' || right(ssn, 4) AS ssn,
    make_date(year(dob), 1, 1) AS dob
)
FROM dim_patients
