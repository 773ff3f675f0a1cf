SELECT
    printf('INJ%03d', row_number() OVER (ORDER BY billing_period_start NULLS LAST, e.icp_id, consumption_id)) AS exception_id,
    consumption_id, e.icp_id, e.retailer_id, e.billing_month, audited_exception_type,
    expected_delivery_charge_unrounded, system_billed_amount_unrounded,
    round_even(system_billed_amount_unrounded - expected_delivery_charge_unrounded, 5)::DECIMAL(20, 5) AS financial_impact
FROM audited_bills
JOIN calculate_expected_billing e USING (consumption_id)
JOIN statements USING (consumption_id)
WHERE audited_exception_type != 'NO_ISSUE'
