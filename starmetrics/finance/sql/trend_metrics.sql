WITH series AS (
    SELECT grid.facility_id, month, coalesce(sum(billed_amount), 0) AS total_billed
    FROM {facility_months} AS grid
    LEFT JOIN {dated_claims} AS claims
        ON claims.facility_id IS NOT DISTINCT FROM grid.facility_id AND claim_month = month
    GROUP BY ALL
)
SELECT
    *,
    total_billed - lag(total_billed, 1) OVER months AS month_change,
    total_billed - lag(total_billed, 12) OVER months AS year_change,
    sum(total_billed) OVER (months ROWS 2 PRECEDING) / least(row_number() OVER months, 3) AS mean_3_months,
    sum(total_billed) OVER (PARTITION BY facility_id, year(month) ORDER BY month) AS ytd_billed
FROM series
WINDOW months AS (PARTITION BY facility_id ORDER BY month)
