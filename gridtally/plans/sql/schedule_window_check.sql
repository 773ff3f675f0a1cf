WITH checked AS (
    SELECT
        *,
        effective_from IS DISTINCT FROM if(price_year = 2025, DATE '2025-04-01', DATE '2026-04-01') AS wrong_start,
        effective_to IS DISTINCT FROM if(price_year = 2025, DATE '2026-03-31', NULL) AS wrong_end
    FROM price_drafts
)
SELECT
    draft_id, line_no, price_year, effective_from, effective_to,
    CASE
        WHEN price_year NOT IN (2025, 2026) THEN 'unknown_year'
        WHEN wrong_start AND wrong_end THEN 'both'
        WHEN wrong_start THEN 'start'
        WHEN wrong_end THEN 'end'
    END AS finding
FROM checked
WHERE finding IS NOT NULL
