-- The bills that are both expected and stated, with their variance. A bill without a variance needs review.
WITH statements AS (
    SELECT
        consumption_id,
        any_value(system_billed_amount_unrounded) AS system_billed_amount_unrounded,
        any_value(system_billed_amount) AS system_billed_amount,
        any_value(system_line_count) AS system_line_count
    FROM system_billing
    GROUP BY consumption_id
),
paired AS (
    SELECT *, CAST(system_billed_amount_unrounded - expected_delivery_charge_unrounded AS DECIMAL(23, 8)) AS gap
    FROM sql_expected_bills
    JOIN statements USING (consumption_id)
)
SELECT
    consumption_id, icp_id, retailer_id, price_category_code, region, billing_month, price_year,
    expected_delivery_charge_unrounded, expected_delivery_charge,
    system_billed_amount_unrounded, system_billed_amount, system_line_count,
    gap AS billing_variance_unrounded,
    CAST(bround(gap, 2) AS DECIMAL(18, 2)) AS billing_variance,
    if(abs(gap) <= :materiality, 'PASS', 'REVIEW') AS validation_status,
    if(abs(gap) > :materiality, if(gap > 0, 'Overbilled', 'Underbilled'), 'No material variance') AS variance_direction
FROM paired
