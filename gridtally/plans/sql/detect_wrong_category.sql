SELECT
    system_line_id, consumption_id, component_name,
    applied_price_category_code, expected_price_category_code, system_charge_unrounded
FROM align_billed_lines
WHERE "matched" AND applied_price_category_code IS DISTINCT FROM expected_price_category_code
