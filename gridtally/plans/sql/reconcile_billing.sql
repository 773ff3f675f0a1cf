SELECT
    consumption_id, e.icp_id, e.retailer_id, price_category_code, region,
    e.billing_month, billing_period_start, billing_period_end, icp_days, price_year, total_kwh,
    expected_delivery_charge_unrounded, expected_delivery_charge,
    system_billed_amount_unrounded, system_billed_amount, system_line_count,
    CASE WHEN s.icp_id IS NULL THEN 'left_only' WHEN e.icp_id IS NULL THEN 'right_only' ELSE 'both' END AS match_status,
    (system_billed_amount_unrounded - expected_delivery_charge_unrounded)::DECIMAL(23, 8) AS billing_variance_unrounded,
    round_even(billing_variance_unrounded, 2)::DECIMAL(18, 2) AS billing_variance,
    abs(billing_variance) AS absolute_variance,
    CASE
        WHEN billing_variance_unrounded > 0.01 THEN 'Overbilled'
        WHEN billing_variance_unrounded < -0.01 THEN 'Underbilled'
        ELSE 'No material variance'
    END AS variance_direction,
    if(abs(billing_variance_unrounded) <= 0.01, 'PASS', 'REVIEW') AS validation_status,
    detected_issue_type
FROM calculate_expected_billing e
JOIN (SELECT consumption_id, total_kwh FROM current_usage) USING (consumption_id)
FULL JOIN statements s USING (consumption_id)
LEFT JOIN classify_root_cause USING (consumption_id)
