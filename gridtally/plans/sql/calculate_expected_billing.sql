SELECT *, round_even(expected_delivery_charge_unrounded, 2)::DECIMAL(18, 2) AS expected_delivery_charge
FROM (
    SELECT
        consumption_id, icp_id, retailer_id, price_category_code, region,
        billing_month, billing_period_start, billing_period_end, icp_days,
        max(price_year) AS price_year,
        sum(expected_charge_unrounded)::DECIMAL(23, 8) AS expected_delivery_charge_unrounded,
        count(delivery_price) AS component_count
    FROM expected_billing_detail
    GROUP BY ALL
)
