SELECT
    consumption_id, e.component_name, quantity, expected_charge_unrounded,
    billing_month IN ('2026-04', '2026-05') AS repriced,
    if(repriced, p.price_year, e.price_year) AS scenario_price_year,
    if(repriced, p.component_code, e.component_code) AS scenario_component_code,
    if(repriced, p.delivery_price, e.delivery_price) AS scenario_price,
    (quantity::DECIMAL(20, 3) * scenario_price)::DECIMAL(23, 8) AS scenario_charge,
    scenario_price IS NULL AS rate_missing
FROM expected_billing_detail e
LEFT JOIN (SELECT * FROM price_schedule WHERE price_year = 2025) p USING (price_category_code, component_name)
