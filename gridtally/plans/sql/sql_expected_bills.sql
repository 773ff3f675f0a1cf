SELECT
    * EXCLUDE (expected_delivery_charge_unrounded, expected_delivery_charge),
    expected_delivery_charge_unrounded, expected_delivery_charge
FROM calculate_expected_billing
SEMI JOIN sql_expected_lines USING (consumption_id)
