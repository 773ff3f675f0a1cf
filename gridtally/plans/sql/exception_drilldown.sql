WITH largest AS (
    SELECT
        retailer_id,
        billing_month,
        (row_number() OVER (PARTITION BY retailer_id, billing_month ORDER BY absolute_variance DESC, consumption_id))
            ::INTEGER AS bill_rank,
        consumption_id, billing_variance, detected_issue_type
    FROM reconcile_billing
    WHERE validation_status = 'REVIEW' AND billing_variance IS NOT NULL
    QUALIFY bill_rank <= 10
),
billed AS (
    SELECT consumption_id, component_name, count(*) AS lines, sum(system_charge_unrounded) AS charge
    FROM billed_lines GROUP BY ALL
),
evidence AS (
    SELECT
        consumption_id,
        component_name,
        expected_charge_unrounded AS expected_charge,
        coalesce(lines, 0) AS billed_lines,
        charge::DECIMAL(23, 8) AS billed_charge,
        (coalesce(charge, 0) - coalesce(expected_charge_unrounded, 0))::DECIMAL(23, 8) AS difference
    FROM expected_billing_detail
    FULL JOIN billed USING (consumption_id, component_name)
)
SELECT * FROM largest JOIN evidence USING (consumption_id)
