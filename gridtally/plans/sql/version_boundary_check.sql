WITH cases(test_date, expected_price_year) AS (
    VALUES (DATE '2026-02-01', 2025), (DATE '2026-03-31', 2025), (DATE '2026-04-01', 2026), (DATE '2026-05-01', 2026)
),
tried AS (
    SELECT *, if(test_date BETWEEN effective_from AND coalesce(effective_to, test_date), price_year, NULL) AS hit
    FROM price_drafts, cases
)
SELECT
    draft_id, test_date, expected_price_year,
    if(count(DISTINCT hit) = 1, min(hit), NULL) AS actual_price_year,
    if(actual_price_year = expected_price_year, 'PASS', 'FAIL') AS test_status
FROM tried
GROUP BY draft_id, test_date, expected_price_year
