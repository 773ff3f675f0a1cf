WITH raw_usage AS (
    SELECT *, [weekend_kwh, peak_kwh, shoulder_kwh, off_peak_kwh, super_off_peak_kwh] AS bands FROM monthly_consumption
),
in_retailers(test_id, offender, failures) AS (
    SELECT 'I01', NULL, (count(*) = 0)::INTEGER FROM retailer_master
    UNION ALL SELECT 'I15', retailer_id, 1 FROM retailer_master WHERE data_origin IS DISTINCT FROM 'Simulated'
),
in_register(test_id, offender, failures) AS (
    SELECT 'I02', NULL, (count(*) = 0)::INTEGER FROM icp_master
    UNION ALL SELECT 'I04', icp_id, count(*) - 1 FROM icp_master GROUP BY icp_id
    UNION ALL SELECT 'I06', retailer_id, 1
        FROM (SELECT retailer_id FROM icp_master EXCEPT SELECT retailer_id FROM retailer_master)
    UNION ALL SELECT 'I08', price_category_code, 1 FROM check_common_domain
    UNION ALL SELECT DISTINCT 'I09', price_category_code, 1 FROM check_functional_dependency
    UNION ALL SELECT 'I15', icp_id, 1 FROM icp_master WHERE data_origin IS DISTINCT FROM 'Simulated'
),
in_usage(test_id, offender, failures) AS (
    SELECT 'I03', NULL, (count(*) = 0)::INTEGER FROM raw_usage
    UNION ALL SELECT 'I05', consumption_id, count(*) - 1 FROM raw_usage GROUP BY consumption_id
    UNION ALL SELECT 'I07', icp_id, 1 FROM (SELECT icp_id FROM raw_usage EXCEPT SELECT icp_id FROM icp_master)
    UNION ALL SELECT 'I10', column_value, 1 FROM check_value_set WHERE column_name = 'billing_month'
    UNION ALL SELECT 'I11', icp_id, 1 FROM raw_usage GROUP BY icp_id HAVING count(DISTINCT billing_month) != 16
    UNION ALL SELECT 'I12', consumption_id, 1 FROM raw_usage
        WHERE (icp_days = billing_period_end - billing_period_start + 1) IS NOT TRUE
    UNION ALL SELECT 'I13', consumption_id, len([kwh FOR kwh IN bands IF kwh < 0]) FROM raw_usage
    UNION ALL SELECT 'I14', consumption_id, 1 FROM raw_usage
        WHERE (weekend_kwh + peak_kwh + shoulder_kwh + off_peak_kwh + super_off_peak_kwh = total_kwh) IS NOT TRUE
    UNION ALL SELECT 'I15', consumption_id, 1 FROM raw_usage WHERE data_origin IS DISTINCT FROM 'Simulated'
)
SELECT test_id, failures_are AS test_name, table_name, offender, sum(failures)::BIGINT AS failure_count
FROM (
    SELECT 'retailer_master' AS table_name, * FROM in_retailers
    UNION ALL SELECT 'icp_master', * FROM in_register
    UNION ALL SELECT 'monthly_consumption', * FROM in_usage
)
JOIN check_descriptions USING (test_id)
WHERE failures > 0
GROUP BY ALL
