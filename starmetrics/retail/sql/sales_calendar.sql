WITH days AS (
    SELECT day::DATE AS date_key
    FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS series(day)
)
SELECT
    date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter, month(date_key)::INT AS month_num,
    strftime(date_key, '%B') AS month_name, strftime(date_key, '%b') AS month_short,
    day(date_key)::INT AS day_of_month, dayofweek(date_key)::INT + 1 AS day_of_week,
    strftime(date_key, '%A') AS day_name, week(date_key)::INT AS week_of_year,
    printf('Q%d %d', quarter, year) AS quarter_label, strftime(date_key, '%b %Y') AS month_year,
    day_name IN ('Saturday', 'Sunday') AS is_weekend,
    make_date(year, month_num, 1) AS first_of_month, last_day(date_key) AS last_of_month,
    (SELECT count(*) FROM fact_sales WHERE order_date = date_key) AS order_count
FROM days
