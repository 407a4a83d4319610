SELECT
    as_of_date, date_trunc('month', as_of_date)::DATE AS month_start, last_day(as_of_date) AS month_end,
    (as_of_date - month_start + 1)::INT AS days_elapsed, (month_end - month_start + 1)::INT AS days_in_month
FROM {latest_day} AS anchor(as_of_date)
