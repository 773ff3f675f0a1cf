WITH published AS (SELECT * FROM reconcile_billing ANTI JOIN held_bills USING (consumption_id)),
totals(output_name, row_count, amount) AS (
    SELECT 'held_bills', count(*), NULL FROM held_bills
    UNION ALL SELECT 'expected_lines', count(*), sum(expected_charge_unrounded)
        FROM expected_billing_detail SEMI JOIN published USING (consumption_id)
    UNION ALL SELECT 'expected_bills', count(*), sum(expected_delivery_charge_unrounded)
        FROM calculate_expected_billing SEMI JOIN published USING (consumption_id)
    UNION ALL SELECT 'reconciliation', count(*), sum(system_billed_amount_unrounded) FROM published
    UNION ALL SELECT 'exceptions', count(*), sum(billing_variance_unrounded) FROM published
        WHERE validation_status = 'REVIEW'
)
SELECT output_name, row_count, amount::DECIMAL(23, 8) AS amount FROM totals
WHERE NOT EXISTS (SELECT * FROM schedule_faults)
