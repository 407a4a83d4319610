WITH lines AS (
    SELECT *, length_of_stay_days > 0 AS has_stay, claim_date - (
        SELECT max(stays.claim_date + stays.length_of_stay_days)
        FROM fact_claims AS stays
        WHERE stays.length_of_stay_days > 0 AND stays.patient_id = own.patient_id AND stays.claim_date < own.claim_date
    ) AS days_at_home
    FROM fact_claims AS own
    WHERE length_of_stay_days > 0 OR is_readmission
), claims AS (
    SELECT
        date_trunc('month', claim_date)::DATE AS month, count(*) FILTER (has_stay) > 0 AS stayed,
        bool_or(is_readmission) AS is_flagged, bool_or(has_stay AND days_at_home BETWEEN 0 AND 30) AS is_return
    FROM lines
    GROUP BY month, claim_id
)
SELECT
    month, count(*) FILTER (stayed) AS claims_with_stay, count(*) FILTER (is_flagged) AS flagged,
    count(*) FILTER (is_flagged AND NOT stayed) AS flagged_without_stay, count(*) FILTER (is_return) AS returned,
    count(*) FILTER (is_flagged AND is_return) AS flagged_and_returned
FROM claims
GROUP BY month
