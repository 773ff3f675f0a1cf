WITH moved AS (
    SELECT *, CASE price_category_code
        WHEN 'LUN' THEN 'GUN' WHEN 'GUN' THEN 'LUN' WHEN 'LUC' THEN 'GUC' WHEN 'GUC' THEN 'LUC' ELSE price_category_code
    END AS scenario_category
    FROM expected_billing_detail
)
SELECT
    consumption_id, m.component_name, m.price_category_code, quantity, expected_charge_unrounded,
    scenario_category IS DISTINCT FROM m.price_category_code AS repriced,
    scenario_category,
    p.component_code AS scenario_component_code,
    p.delivery_price AS scenario_price,
    (quantity::DECIMAL(20, 3) * p.delivery_price)::DECIMAL(23, 8) AS scenario_charge,
    p.delivery_price IS NULL AS rate_missing
FROM moved m
LEFT JOIN price_schedule p
    ON p.price_category_code = scenario_category AND p.price_year = m.price_year AND p.component_name = m.component_name
