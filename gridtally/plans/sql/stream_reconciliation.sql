SELECT
    consumption_id, expected_delivery_charge_unrounded, r.system_billed_amount_unrounded, billing_variance_unrounded,
    CASE match_status
        WHEN 'left_only' THEN 'AWAITING_BILL' WHEN 'right_only' THEN 'AWAITING_USAGE' ELSE validation_status
    END AS bill_status,
    (issued_at::DATE - first_received_at::DATE)::INTEGER AS days_to_bill
FROM reconcile_billing r
LEFT JOIN statements USING (consumption_id)
LEFT JOIN upsert_consumption USING (consumption_id)
