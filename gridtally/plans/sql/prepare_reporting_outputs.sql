WITH bills AS (
    SELECT *, if(abs(billing_variance_unrounded) > 0.01, billing_variance_unrounded, 0) AS material FROM reconcile_billing
)
SELECT
    CASE 0
        WHEN grouping(billing_month) THEN 'month'
        WHEN grouping(retailer_id) THEN 'retailer'
        WHEN grouping(price_category_code) THEN 'category'
        ELSE 'total'
    END AS level,
    billing_month, price_year, retailer_id, price_category_code,
    count(*) AS bill_count,
    sum(total_kwh)::DECIMAL(22, 3) AS total_consumption_kwh,
    round_even(sum(expected_delivery_charge_unrounded), 2)::DECIMAL(18, 2) AS expected_revenue,
    round_even(sum(system_billed_amount_unrounded), 2)::DECIMAL(18, 2) AS system_billed_revenue,
    round_even(coalesce(sum(material), 0), 2)::DECIMAL(18, 2) AS net_billing_variance,
    round_even(coalesce(sum(abs(material)), 0), 2)::DECIMAL(18, 2) AS total_absolute_variance,
    count(*) FILTER (validation_status = 'REVIEW') AS exception_count,
    round_even(coalesce(sum(greatest(material, 0)), 0), 2)::DECIMAL(18, 2) AS overbilled_amount,
    round_even(coalesce(sum(greatest(-material, 0)), 0), 2)::DECIMAL(18, 2) AS underbilled_amount,
    count(*) FILTER (validation_status = 'PASS') AS passed_bill_count,
    round_even((100 * passed_bill_count / nullif(bill_count, 0))::DECIMAL(30, 10), 2)::DECIMAL(18, 2)
        AS billing_accuracy_rate_pct,
    round_even((100 * exception_count / nullif(bill_count, 0))::DECIMAL(30, 10), 2)::DECIMAL(18, 2) AS exception_rate_pct
FROM bills
GROUP BY GROUPING SETS ((billing_month, price_year), (retailer_id), (price_category_code), ())
