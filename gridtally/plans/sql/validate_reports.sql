WITH months AS (SELECT * FROM prepare_reporting_outputs WHERE level = 'month'),
counts(test_id, failures) AS (
    SELECT 'P01', abs(count(*) - (SELECT count(*) FROM price_impact)) FROM reconcile_billing
        WHERE billing_month IN ('2026-04', '2026-05')
    UNION ALL SELECT 'P02', 2 - count(DISTINCT billing_month) FROM price_impact
    UNION ALL SELECT 'P03', count(*) FROM price_impact WHERE charge_at_old_rates IS NULL OR charge_at_new_rates IS NULL
    UNION ALL SELECT 'P04', count(*) FROM price_impact
        WHERE (abs(charge_at_new_rates - charge_at_old_rates - price_change_impact) <= 0.000011) IS NOT TRUE
    UNION ALL SELECT 'P05', abs(count(*) - (SELECT count(*) FROM months))
        FROM (SELECT DISTINCT billing_month, price_year FROM reconcile_billing)
    UNION ALL SELECT 'P06', abs(count(*) - (SELECT count(*) FROM retailer_performance))
        FROM (SELECT DISTINCT retailer_id FROM reconcile_billing)
    UNION ALL SELECT 'P07', abs(count(*) - (SELECT count(*) FROM category_performance))
        FROM (SELECT DISTINCT price_category_code FROM reconcile_billing)
    UNION ALL SELECT 'P08', abs(count(*) - (SELECT coalesce(sum(bill_count), 0) FROM months)) FROM reconcile_billing
    UNION ALL SELECT 'P09', abs(count(*) - (SELECT coalesce(sum(exception_count), 0) FROM months)) FROM reconcile_billing
        WHERE validation_status = 'REVIEW'
    UNION ALL SELECT 'P10', count(*) FROM months
        WHERE (abs(system_billed_revenue - expected_revenue - net_billing_variance) <= 0.011) IS NOT TRUE
)
SELECT
    test_id, failures::BIGINT AS failure_count, if(failures = 0, 'PASS', 'FAIL') AS test_status,
    format('{}: {:,}', failures_are, failure_count) AS detail
FROM counts
JOIN check_descriptions USING (test_id)
