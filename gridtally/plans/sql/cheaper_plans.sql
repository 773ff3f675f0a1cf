SELECT
    icp_id, retailer_id, price_category_code, scenario_category AS cheaper_category,
    count(DISTINCT consumption_id) AS bill_count,
    round_even(sum(expected_charge_unrounded), 2)::DECIMAL(18, 2) AS current_charge,
    round_even(sum(expected_charge_unrounded - scenario_charge), 2)::DECIMAL(18, 2) AS saving
FROM reprice_with_category
JOIN (SELECT consumption_id, icp_id, retailer_id, billing_month FROM calculate_expected_billing) USING (consumption_id)
ANTI JOIN quarantine_usage USING (consumption_id)
WHERE repriced AND NOT rate_missing AND billing_month >= '2025-06'
GROUP BY ALL
HAVING sum(expected_charge_unrounded - scenario_charge) > 0.01
