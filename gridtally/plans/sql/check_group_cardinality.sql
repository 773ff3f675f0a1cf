WITH counted(check_name, group_key, actual_count, expected_count) AS (
    SELECT 'months_per_connection', icp_id, count(DISTINCT billing_month), 16::BIGINT FROM monthly_consumption GROUP BY ALL
    UNION ALL
    SELECT 'lines_per_bill', consumption_id, count(DISTINCT system_line_id), 6 FROM system_billing_detail GROUP BY ALL
)
SELECT * FROM counted WHERE actual_count != expected_count
