WITH orphans(child_table, child_key, missing_value) AS (
    SELECT 'icp_master', icp_id, retailer_id FROM icp_master ANTI JOIN retailer_master USING (retailer_id)
    UNION ALL SELECT 'monthly_consumption', consumption_id, icp_id
        FROM monthly_consumption ANTI JOIN icp_master USING (icp_id)
    UNION ALL SELECT 'system_billing_detail', system_line_id, icp_id
        FROM system_billing_detail ANTI JOIN icp_master USING (icp_id)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
