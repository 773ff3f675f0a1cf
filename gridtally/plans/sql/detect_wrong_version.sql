SELECT
    system_line_id, consumption_id, component_name,
    applied_price_year, expected_price_year, system_delivery_price, expected_delivery_price
FROM align_billed_lines
WHERE "matched" AND applied_price_year IS DISTINCT FROM expected_price_year
