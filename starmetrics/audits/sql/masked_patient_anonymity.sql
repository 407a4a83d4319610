WITH crowds AS (
    SELECT [
        count(*) OVER (PARTITION BY left(patient_name, 1), string_split(patient_name, ' ')[2]),
        count(*) OVER (PARTITION BY year(dob), gender, state),
        count(*) OVER (PARTITION BY year(dob), gender, zip_code),
        count(*) OVER (PARTITION BY year(dob), right(ssn, 4))
    ] AS sizes
    FROM dim_patients
)
SELECT
    knowledge, count(size) AS patients, count(*) FILTER (size = 1) AS unique_patients,
    count(*) FILTER (size < 5) AS exposed_patients
FROM (VALUES (1, 'name'), (2, 'birth_gender_state'), (3, 'birth_gender_zip'), (4, 'birth_number')) AS kinds(n, knowledge)
LEFT JOIN (SELECT unnest([1, 2, 3, 4]) AS n, unnest(sizes) AS size FROM crowds) USING (n)
GROUP BY knowledge
