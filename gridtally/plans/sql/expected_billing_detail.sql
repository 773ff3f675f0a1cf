SELECT
    consumption_id, icp_id, retailer_id, q.price_category_code, region,
    billing_month, billing_period_start, billing_period_end, icp_days,
    price_year, q.component_name, quantity, quantity_unit, component_code, delivery_price, unit,
    coalesce(price_year IS NOT NULL AND (effective_to IS NULL OR effective_to >= billing_period_end), false)
        AS price_effective_for_period,
    (quantity::DECIMAL(20, 3) * delivery_price)::DECIMAL(23, 8) AS expected_charge_unrounded,
    round_even(expected_charge_unrounded, 5)::DECIMAL(20, 5) AS expected_charge_display
FROM charge_quantities q
LEFT JOIN price_schedule p
    ON p.price_category_code = q.price_category_code AND p.component_name = q.component_name
    AND billing_period_start BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
