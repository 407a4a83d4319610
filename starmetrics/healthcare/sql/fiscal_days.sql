SELECT
    day::DATE AS date_key, year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month_num,
    strftime(day, '%B') AS month_name, strftime(day, '%b') AS month_short, day(day)::INT AS day_of_month,
    dayofweek(day)::INT + 1 AS day_of_week, strftime(day, '%A') AS day_name, week(day)::INT AS week_of_year,
    'FY' || (year + quarter // 4) AS fiscal_year, 'FQ' || (quarter % 4 + 1) AS fiscal_quarter,
    day_name IN ('Saturday', 'Sunday') AS is_weekend
FROM generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS series(day)
