SELECT
    retailer_id, billing_month, price_year, price_category_code, component_name, component_code,
    count(*) AS bill_count, sum(quantity)::DECIMAL(22, 3) AS quantity, delivery_price, unit,
    round_even(sum(expected_charge_unrounded), 2)::DECIMAL(18, 2) AS amount
FROM expected_billing_detail ANTI JOIN quarantine_usage USING (consumption_id)
GROUP BY ALL
