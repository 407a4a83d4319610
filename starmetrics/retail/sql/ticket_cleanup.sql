WITH cut AS (
    SELECT *, regexp_extract(issue_description, '(?s)^(.*?)( - | -- |: )(.*)$', ['head', 'mark', 'tail']) AS piece
    FROM {timed_tickets}
)
SELECT
    ticket_id, customer_id, created AS created_at, resolved AS resolved_at,
    CASE if(regexp_full_match(priority, '[ A-Za-z]*'), upper(trim(priority, ' ')), NULL)
        WHEN 'LOW' THEN 'Low' WHEN 'MEDIUM' THEN 'Medium' WHEN 'HIGH' THEN 'High' WHEN 'CRITICAL' THEN 'Critical'
    END AS priority,
    status,
    nullif(lower(trim(piece.head, ' ')), '') AS area,
    nullif(trim(if(piece.mark != '', piece.tail, issue_description), ' '), '') AS issue,
    resolution_hours, csat_score
FROM cut
