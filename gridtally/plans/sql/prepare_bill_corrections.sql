WITH wrong_bills AS (
    SELECT consumption_id, retailer_id, billing_month, system_billed_amount_unrounded AS stated
    FROM reconcile_billing ANTI JOIN quarantine_usage USING (consumption_id)
    WHERE validation_status = 'REVIEW' AND billing_variance_unrounded IS NOT NULL
),
kept AS (
    SELECT consumption_id, component_name, min(system_line_id) AS system_line_id
    FROM billed_lines JOIN expected_billing_detail USING (consumption_id, component_name)
    WHERE applied_price_category_code = price_category_code AND applied_price_year = price_year
        AND system_quantity = quantity AND system_delivery_price = delivery_price
        AND system_charge_unrounded = expected_charge_unrounded
    GROUP BY ALL
),
entries(consumption_id, entry_type, component_name, system_line_id, quantity, delivery_price, charge) AS (
    SELECT
        consumption_id, 'REVERSAL', component_name, system_line_id, system_quantity, system_delivery_price,
        -system_charge_unrounded
    FROM billed_lines ANTI JOIN kept USING (system_line_id)
    UNION ALL SELECT consumption_id, 'CHARGE', component_name, NULL, quantity, delivery_price, expected_charge_unrounded
    FROM expected_billing_detail ANTI JOIN kept USING (consumption_id, component_name)
    UNION ALL SELECT
        consumption_id, 'STATEMENT', NULL, NULL, NULL, NULL, coalesce(sum(system_charge_unrounded), 0) - stated AS gap
    FROM wrong_bills LEFT JOIN billed_lines USING (consumption_id)
    GROUP BY consumption_id, stated
    HAVING gap != 0
)
SELECT
    consumption_id, retailer_id, billing_month, entry_type, component_name, system_line_id, quantity, delivery_price,
    coalesce(charge, 0)::DECIMAL(23, 8) AS amount
FROM entries JOIN wrong_bills USING (consumption_id)
