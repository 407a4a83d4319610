SELECT *, times[1] AS created, times[2] AS resolved
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND text NOT LIKE '0000%'
            THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
        END
        FOR text IN [created_at, resolved_at]
    ] AS times
    FROM fact_support_tickets_raw
)
