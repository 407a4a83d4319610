SELECT 'admin' AS caller, * FROM dim_patients
UNION ALL
SELECT 'analyst', * FROM {masked_patients}
