WITH free AS (SELECT * FROM system_billing_detail WHERE component_name = 'Super Off Peak'),
cells(table_name, record_key, column_name, is_right) AS (
    SELECT 'retailer_master', retailer_id, 'data_origin', data_origin = 'Simulated' FROM retailer_master
    UNION ALL SELECT 'icp_master', icp_id, 'data_origin', data_origin = 'Simulated' FROM icp_master
    UNION ALL SELECT 'monthly_consumption', consumption_id, 'data_origin', data_origin = 'Simulated'
        FROM monthly_consumption
    UNION ALL SELECT 'system_billing_detail', system_line_id, 'system_delivery_price', system_delivery_price = 0 FROM free
    UNION ALL SELECT 'system_billing_detail', system_line_id, 'system_charge_unrounded', system_charge_unrounded = 0
        FROM free
)
SELECT table_name, record_key, column_name, count(*) AS row_count FROM cells WHERE is_right IS NOT TRUE GROUP BY ALL
