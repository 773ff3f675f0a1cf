-- Revenue, material variance and accuracy by month. A variance is material exactly when its bill is in review.
WITH sums AS (
    SELECT
        billing_month,
        price_year,
        count(*) AS bills,
        count_if(validation_status = 'PASS') AS passes,
        sum(expected_delivery_charge_unrounded) AS expected,
        sum(system_billed_amount_unrounded) AS billed,
        sum(billing_variance_unrounded) FILTER (WHERE validation_status = 'REVIEW') AS net,
        sum(abs(billing_variance_unrounded)) FILTER (WHERE validation_status = 'REVIEW') AS gross
    FROM sql_reconciliation
    GROUP BY ALL
)
SELECT
    billing_month,
    price_year,
    bills AS bill_count,
    CAST(bround(expected, 2) AS DECIMAL(18, 2)) AS expected_revenue,
    CAST(bround(billed, 2) AS DECIMAL(18, 2)) AS system_billed_revenue,
    CAST(bround(zeroifnull(net), 2) AS DECIMAL(18, 2)) AS net_billing_variance,
    CAST(bround(zeroifnull(gross), 2) AS DECIMAL(18, 2)) AS total_absolute_variance,
    bills - passes AS exception_count,
    CAST(bround(CAST(100 * passes AS DECIMAL(18, 0)) / bills, 2) AS DECIMAL(18, 2)) AS billing_accuracy_rate_pct
FROM sums
