WITH posted AS (
    SELECT
        claim_month, date_diff('month', claim_month, posted_at::DATE)::INT AS lag_months,
        count(*) AS posted_rows, coalesce(sum(billed_amount), 0) AS posted_billed
    FROM {dated_claims}
    GROUP BY ALL
)
SELECT
    *,
    sum(posted_billed) OVER (PARTITION BY claim_month ORDER BY lag_months) AS cumulative_billed,
    cumulative_billed / nullif(sum(posted_billed) OVER (PARTITION BY claim_month), 0) AS completion
FROM posted
