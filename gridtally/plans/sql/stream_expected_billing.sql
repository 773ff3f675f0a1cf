SELECT
    consumption_id, received_at, e.icp_id, retailer_id, e.billing_month, price_year,
    expected_delivery_charge_unrounded, expected_delivery_charge
FROM calculate_expected_billing e
JOIN current_usage USING (consumption_id)
