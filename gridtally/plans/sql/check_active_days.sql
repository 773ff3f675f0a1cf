WITH billed AS (
    SELECT consumption_id, sum(coalesce(system_quantity, 0))::DECIMAL(22, 3) AS billed_days
    FROM billed_lines WHERE component_name = 'Fixed Daily Charge' GROUP BY ALL
)
SELECT
    consumption_id,
    icp_id,
    greatest(
        least(billing_period_end, connection_end_date) - greatest(billing_period_start, connection_start_date) + 1, 0
    )::INTEGER AS active_days,
    billed_days,
    (billed_days - active_days)::DECIMAL(22, 3) AS excess_days
FROM current_usage
JOIN connections USING (icp_id)
JOIN billed USING (consumption_id)
WHERE calculated_days IS NOT NULL AND excess_days != 0
