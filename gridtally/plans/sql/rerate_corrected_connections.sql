WITH corrected AS (
    SELECT
        consumption_id, m.retailer_id, m.price_category_code,
        sum(quantity::DECIMAL(20, 3) * delivery_price)::DECIMAL(23, 8) AS charge
    FROM charge_quantities q
    LEFT JOIN merge_icp_corrections m USING (icp_id)
    LEFT JOIN price_schedule p
        ON p.price_category_code = m.price_category_code AND p.component_name = q.component_name
        AND billing_period_start BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
    GROUP BY ALL
)
SELECT
    consumption_id, icp_id, billing_month,
    b.retailer_id AS retailer_before, a.retailer_id AS retailer_after,
    b.price_category_code AS category_before, a.price_category_code AS category_after,
    expected_delivery_charge_unrounded AS charge_before, charge AS charge_after,
    (charge - expected_delivery_charge_unrounded)::DECIMAL(23, 8) AS adjustment
FROM calculate_expected_billing b
JOIN corrected a USING (consumption_id)
WHERE retailer_before IS DISTINCT FROM retailer_after
    OR category_before IS DISTINCT FROM category_after
    OR charge_before IS DISTINCT FROM charge_after
