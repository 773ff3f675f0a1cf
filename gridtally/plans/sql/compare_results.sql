SELECT
    consumption_id,
    CASE WHEN m.icp_id IS NULL THEN 'left_only' WHEN s.icp_id IS NULL THEN 'right_only' ELSE 'both' END AS match_status,
    s.expected_delivery_charge_unrounded AS sql_amount,
    m.expected_delivery_charge_unrounded AS main_amount,
    abs(sql_amount - main_amount)::DECIMAL(23, 8) AS absolute_difference
FROM sql_expected_bills s
FULL JOIN calculate_expected_billing m USING (consumption_id)
