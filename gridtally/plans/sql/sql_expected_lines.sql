SELECT
    consumption_id, icp_id, retailer_id, price_category_code, region,
    billing_month, billing_period_start, billing_period_end, icp_days,
    price_year, component_name, component_code, quantity, quantity_unit, delivery_price, unit AS price_unit,
    expected_charge_unrounded
FROM expected_billing_detail
WHERE price_effective_for_period
