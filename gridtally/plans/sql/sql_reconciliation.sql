SELECT
    consumption_id, icp_id, retailer_id, price_category_code, region, billing_month, price_year,
    expected_delivery_charge_unrounded, expected_delivery_charge,
    system_billed_amount_unrounded, system_billed_amount, system_line_count,
    billing_variance_unrounded, billing_variance, validation_status, variance_direction
FROM reconcile_billing
SEMI JOIN sql_expected_bills USING (consumption_id)
WHERE match_status = 'both'
