WITH counts(test_id, failure_count) AS (
    SELECT 'Q01', count(*) FROM check_unique WHERE table_name = 'icp_master'
    UNION ALL SELECT 'Q02', count(*) FROM check_unique WHERE table_name = 'monthly_consumption'
    UNION ALL SELECT 'Q03', count(*) FROM monthly_consumption ANTI JOIN icp_master USING (icp_id)
    UNION ALL SELECT 'Q04', count(*) FROM icp_master ANTI JOIN retailer_master USING (retailer_id)
    UNION ALL SELECT 'Q05', count(*) FROM monthly_consumption JOIN check_non_negative USING (consumption_id, received_at)
    UNION ALL SELECT 'Q06', count(*) FROM monthly_consumption JOIN check_row_identity USING (consumption_id, received_at)
        WHERE abs(difference) > 0.001
    UNION ALL SELECT 'Q07', count(*) FROM sql_expected_bills WHERE component_count != 6
)
SELECT test_id, failures_are AS test_name, failure_count FROM counts JOIN check_descriptions USING (test_id)
