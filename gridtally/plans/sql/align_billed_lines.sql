SELECT
    system_line_id, consumption_id, component_name, applied_price_category_code, applied_price_year,
    system_quantity, system_delivery_price, system_charge_unrounded,
    quantity_unit IS NOT NULL AS "matched",
    price_category_code AS expected_price_category_code,
    price_year AS expected_price_year,
    component_code AS expected_component_code,
    quantity AS expected_quantity,
    delivery_price AS expected_delivery_price,
    expected_charge_unrounded,
    icp_days
FROM billed_lines
LEFT JOIN expected_billing_detail USING (consumption_id, component_name)
