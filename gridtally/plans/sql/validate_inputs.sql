WITH counts(test_id, failures) AS (
    SELECT 'I01', (count(*) = 0)::INTEGER FROM retailer_master
    UNION ALL SELECT 'I02', (count(*) = 0)::INTEGER FROM icp_master
    UNION ALL SELECT 'I03', (count(*) = 0)::INTEGER FROM monthly_consumption
    UNION ALL SELECT 'I04', count(*) - count(DISTINCT icp_id) FROM icp_master
    UNION ALL SELECT 'I05', count(*) - count(DISTINCT consumption_id) FROM monthly_consumption
    UNION ALL SELECT 'I06', count(*)
        FROM (SELECT retailer_id FROM icp_master EXCEPT SELECT retailer_id FROM retailer_master)
    UNION ALL SELECT 'I07', count(*) FROM (SELECT icp_id FROM monthly_consumption EXCEPT SELECT icp_id FROM icp_master)
    UNION ALL SELECT 'I08', count(*) FROM check_common_domain
    UNION ALL SELECT 'I09', count(DISTINCT price_category_code) FROM check_functional_dependency
    UNION ALL SELECT 'I10', count(*) FROM check_value_set WHERE column_name = 'billing_month'
    UNION ALL SELECT 'I11', count(*) FROM check_group_cardinality WHERE check_name = 'months_per_connection'
    UNION ALL SELECT 'I12', count(*) FROM monthly_consumption
        WHERE (icp_days = billing_period_end - billing_period_start + 1) IS NOT TRUE
    UNION ALL SELECT 'I13', count(*)
        FROM (
            SELECT unnest([weekend_kwh, peak_kwh, shoulder_kwh, off_peak_kwh, super_off_peak_kwh]) AS kwh
            FROM monthly_consumption
        )
        WHERE kwh < 0
    UNION ALL SELECT 'I14', count(*) FROM monthly_consumption
        WHERE (weekend_kwh + peak_kwh + shoulder_kwh + off_peak_kwh + super_off_peak_kwh = total_kwh) IS NOT TRUE
    UNION ALL SELECT 'I15', coalesce(sum(row_count), 0) FROM check_constant WHERE column_name = 'data_origin'
)
SELECT
    test_id, failures::BIGINT AS failure_count, if(failures = 0, 'PASS', 'FAIL') AS test_status,
    format('{}: {:,}', failures_are, failure_count) AS detail
FROM counts
JOIN check_descriptions USING (test_id)
