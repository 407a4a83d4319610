WITH totals AS (
    SELECT
        facility_id, (100 * sum(billed_amount))::HUGEINT AS cents, count(DISTINCT claim_id) AS claims,
        count(DISTINCT denied_id) AS denied
    FROM {claim_lines}
    GROUP BY facility_id
), figures(facility_id, display_name, numerator, denominator, places, compact, prefix, suffix) AS (
    SELECT facility_id, 'Total Billed', cents, 100, 2, true, '$', '' FROM totals
    UNION ALL SELECT facility_id, 'Claim Count', claims, 1, 0, true, '', '' FROM totals
    UNION ALL SELECT facility_id, 'Denied Claims', denied, 1, 0, false, '', '' FROM totals
    UNION ALL SELECT facility_id, 'Avg Claim Value', cents, 100 * claims, 2, false, '$', '' FROM totals
    UNION ALL SELECT facility_id, 'Denial Rate', 100 * denied, claims, 1, false, '', '%' FROM totals
), rounded AS (
    SELECT
        *,
        if(compact, least((length((abs(numerator) // denominator)::VARCHAR) - 1) // 3, 4), 0) AS thousands,
        denominator * (1000 ** thousands)::HUGEINT AS divisor,
        (10 ** places)::BIGINT AS scale,
        ((2 * abs(numerator) * scale + divisor) // (2 * divisor))::BIGINT AS digits
    FROM figures
)
SELECT
    facility_id, display_name,
    if(numerator < 0, '-', '') || prefix || printf('%,d', digits // scale)
        || if(places > 0, '.' || lpad((digits % scale)::VARCHAR, places, '0'), '')
        || ['', 'K', 'M', 'B', 'T'][thousands + 1] || suffix AS formatted
FROM rounded
