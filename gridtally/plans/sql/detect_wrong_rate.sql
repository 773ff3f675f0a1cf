SELECT
    system_line_id, consumption_id, l.component_name, applied_price_category_code, applied_price_year,
    system_delivery_price,
    delivery_price AS scheduled_price,
    (system_quantity::DECIMAL(20, 3) * (system_delivery_price - delivery_price))::DECIMAL(23, 8) AS rate_effect
FROM billed_lines l
JOIN price_schedule p
    ON price_year = applied_price_year AND price_category_code = applied_price_category_code
    AND p.component_name = l.component_name
WHERE system_delivery_price IS DISTINCT FROM delivery_price
