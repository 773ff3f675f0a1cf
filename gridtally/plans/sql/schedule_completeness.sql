WITH required AS (
    SELECT *
    FROM (SELECT DISTINCT draft_id FROM price_drafts),
        (VALUES (2025), (2026)) years(price_year),
        (VALUES ('LUN'), ('LUC'), ('GUN'), ('GUC')) categories(price_category_code),
        (SELECT * FROM components)
),
present AS (SELECT draft_id, price_year, price_category_code, component_name FROM price_drafts)
SELECT *, 'missing' AS finding FROM (SELECT * FROM required EXCEPT SELECT * FROM present)
UNION ALL
SELECT *, 'unexpected' FROM (SELECT * FROM present EXCEPT SELECT * FROM required)
