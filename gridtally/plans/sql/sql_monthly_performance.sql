SELECT
    billing_month,
    price_year,
    count(*) AS bill_count,
    round_even(sum(expected_delivery_charge_unrounded), 2)::DECIMAL(18, 2) AS expected_revenue,
    round_even(sum(system_billed_amount_unrounded), 2)::DECIMAL(18, 2) AS system_billed_revenue,
    round_even(sum(material), 2)::DECIMAL(18, 2) AS net_billing_variance,
    round_even(sum(abs(material)), 2)::DECIMAL(18, 2) AS total_absolute_variance,
    count(*) FILTER (validation_status = 'REVIEW') AS exception_count,
    round_even((100 - 100 * exception_count / bill_count)::DECIMAL(30, 10), 2)::DECIMAL(18, 2) AS billing_accuracy_rate_pct
FROM (SELECT *, if(abs(billing_variance_unrounded) > 0.01, billing_variance_unrounded, 0) AS material FROM sql_reconciliation)
GROUP BY billing_month, price_year
