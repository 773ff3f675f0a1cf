SELECT
    system_line_id, consumption_id, system_quantity, icp_days, (system_quantity - icp_days)::DECIMAL(22, 3) AS excess_days
FROM billed_lines
JOIN current_usage USING (consumption_id)
WHERE component_name = 'Fixed Daily Charge' AND system_quantity IS DISTINCT FROM icp_days
