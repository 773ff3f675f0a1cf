SELECT consumption_id, received_at, billing_period_start, billing_period_end, icp_days, calculated_days
FROM usage_versions
WHERE (icp_days = calculated_days) IS NOT TRUE
