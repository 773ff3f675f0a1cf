WITH billed AS (
    SELECT
        consumption_id,
        component_name,
        row_number() OVER (PARTITION BY consumption_id, component_name ORDER BY system_line_id) AS place,
        coalesce(system_quantity, 0)::DECIMAL(20, 3) AS quantity,
        coalesce(system_delivery_price, 0)::DECIMAL(10, 5) AS rate,
        coalesce(system_charge_unrounded, 0) AS charge
    FROM billed_lines
),
expected AS (
    SELECT
        consumption_id,
        component_name,
        1 AS place,
        coalesce(quantity, 0)::DECIMAL(20, 3) AS quantity,
        coalesce(delivery_price, 0)::DECIMAL(10, 5) AS rate,
        coalesce(expected_charge_unrounded, 0) AS charge
    FROM expected_billing_detail
)
SELECT
    consumption_id,
    billing_variance_unrounded,
    coalesce(sum((b.quantity - e.quantity) * e.rate), 0)::DECIMAL(23, 8) AS quantity_effect,
    coalesce(sum(b.quantity * (b.rate - e.rate)), 0)::DECIMAL(23, 8) AS rate_effect,
    coalesce(sum(b.charge - b.quantity * b.rate) FILTER (e.charge IS NOT NULL), 0)::DECIMAL(23, 8) AS calculation_effect,
    coalesce(sum(b.charge) FILTER (e.charge IS NULL), 0)::DECIMAL(23, 8) AS extra_line_effect,
    coalesce(-sum(e.charge) FILTER (b.charge IS NULL), 0)::DECIMAL(23, 8) AS missing_line_effect,
    (system_billed_amount_unrounded - coalesce(sum(b.charge), 0))::DECIMAL(23, 8) AS statement_effect
FROM expected e
FULL JOIN billed b USING (consumption_id, component_name, place)
JOIN reconcile_billing USING (consumption_id)
WHERE validation_status = 'REVIEW' AND billing_variance_unrounded IS NOT NULL
GROUP BY consumption_id, billing_variance_unrounded, system_billed_amount_unrounded
