-- Revenue, exceptions and exposure by the retailer that the register names.
WITH sums AS (
    SELECT
        retailer_id,
        count(*) AS bills,
        count_if(validation_status = 'REVIEW') AS exceptions,
        sum(expected_delivery_charge_unrounded) AS expected,
        sum(system_billed_amount_unrounded) AS billed,
        sum(abs(billing_variance_unrounded)) FILTER (WHERE validation_status = 'REVIEW') AS gross
    FROM sql_reconciliation
    GROUP BY ALL
)
SELECT
    retailer_id,
    bills AS bill_count,
    CAST(bround(expected, 2) AS DECIMAL(18, 2)) AS expected_revenue,
    CAST(bround(billed, 2) AS DECIMAL(18, 2)) AS system_billed_revenue,
    exceptions AS exception_count,
    CAST(bround(zeroifnull(gross), 2) AS DECIMAL(18, 2)) AS total_absolute_variance
FROM sums
