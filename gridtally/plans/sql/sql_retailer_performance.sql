SELECT
    retailer_id,
    count(*) AS bill_count,
    round_even(sum(expected_delivery_charge_unrounded), 2)::DECIMAL(18, 2) AS expected_revenue,
    round_even(sum(system_billed_amount_unrounded), 2)::DECIMAL(18, 2) AS system_billed_revenue,
    count(*) FILTER (validation_status = 'REVIEW') AS exception_count,
    round_even(sum(if(size > 0.01, size, 0)), 2)::DECIMAL(18, 2) AS total_absolute_variance
FROM (SELECT *, abs(billing_variance_unrounded) AS size FROM sql_reconciliation)
GROUP BY retailer_id
