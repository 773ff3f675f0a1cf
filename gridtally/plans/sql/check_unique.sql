WITH counted(table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'icp_master', icp_id, count(*), count(DISTINCT t) FROM icp_master t GROUP BY ALL
    UNION ALL SELECT 'monthly_consumption', consumption_id, count(*), count(DISTINCT t)
        FROM monthly_consumption t GROUP BY ALL
    UNION ALL SELECT 'system_billing', consumption_id, count(*), count(DISTINCT t) FROM system_billing t GROUP BY ALL
    UNION ALL SELECT 'system_billing_detail', system_line_id, count(*), count(DISTINCT t)
        FROM system_billing_detail t GROUP BY ALL
)
SELECT * FROM counted WHERE row_count > 1
