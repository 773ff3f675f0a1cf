SELECT consumption_id, retailer_id, billing_month, component_name, quantity, expected_charge_unrounded
FROM expected_billing_detail
SEMI JOIN billed_lines USING (consumption_id)
ANTI JOIN system_billing_detail USING (consumption_id, component_name)
