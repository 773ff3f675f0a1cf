SELECT
    connection_group, control_type, price_category_code, component_name, component_code, unit,
    max(delivery_price) FILTER (price_year = 2025) AS delivery_price_old,
    max(delivery_price) FILTER (price_year = 2026) AS delivery_price_new,
    CASE
        WHEN delivery_price_old IS NULL THEN 'New' WHEN delivery_price_new IS NULL THEN 'Discontinued' ELSE 'Existing'
    END AS component_status,
    (delivery_price_new - delivery_price_old)::DECIMAL(10, 5) AS price_change,
    CASE
        WHEN delivery_price_old != 0 THEN round_even((100 * price_change / delivery_price_old)::DECIMAL(30, 10), 2)
        WHEN price_change = 0 THEN 0
    END::DECIMAL(18, 2) AS price_change_pct
FROM price_schedule
WHERE price_year IN (2025, 2026)
GROUP BY connection_group, control_type, price_category_code, component_name, component_code, unit
