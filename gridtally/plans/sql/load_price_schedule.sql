WITH draft AS (
    SELECT * REPLACE (nullif(component_code, '') AS component_code) FROM price_drafts
    WHERE draft_id = (SELECT max(draft_id) FROM validate_price_schedules WHERE draft_accepted)
)
SELECT
    price_year, price_category_code, component_name, component_code, effective_from, effective_to,
    delivery_price, unit, draft_id AS loaded_from_draft
FROM (
    SELECT * FROM draft
    UNION ALL BY NAME
    SELECT * FROM price_schedule ANTI JOIN draft USING (price_year, price_category_code, component_name)
)
