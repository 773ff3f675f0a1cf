SELECT
    system_line_id, consumption_id, component_name,
    concat_ws(
        ',',
        if(retailer_id IS NULL, 'retailer_id', NULL),
        if(applied_price_category_code IS NULL, 'applied_price_category_code', NULL),
        if(applied_price_year IS NULL, 'applied_price_year', NULL),
        if(system_component_code IS NULL, 'system_component_code', NULL),
        if(system_quantity IS NULL, 'system_quantity', NULL),
        if(system_delivery_price IS NULL, 'system_delivery_price', NULL),
        if(system_charge_unrounded IS NULL, 'system_charge_unrounded', NULL)
    ) AS missing_columns
FROM billed_lines
WHERE missing_columns != ''
