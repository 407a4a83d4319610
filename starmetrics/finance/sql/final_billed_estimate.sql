WITH posted AS (
    SELECT
        claim_month, coalesce(billed_amount, 0) AS billed, posted_at::DATE - claim_month AS lag,
        (max(posted_at::DATE) OVER () - claim_month)::INT AS age
    FROM {dated_claims}
), months AS (
    SELECT *, (SELECT sum(if(lag <= age_days, billed, 0)) / nullif(sum(billed), 0) FROM posted WHERE age >= 365) AS share
    FROM (SELECT claim_month, age AS age_days, sum(billed) AS posted_billed FROM posted GROUP BY ALL)
)
SELECT
    claim_month, age_days, posted_billed,
    CASE WHEN age_days >= 365 THEN 1 WHEN age_days >= 0 AND share > 0 THEN least(share, 1) END AS expected_completion,
    posted_billed / expected_completion AS estimated_billed
FROM months
