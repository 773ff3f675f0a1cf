SELECT
    received_at::DATE AS received_date,
    retailer_id,
    count(*) AS row_count,
    count(*) FILTER (c.icp_id IS NULL) AS unknown_icp_rows,
    count(*) FILTER ((icp_days = calculated_days) IS NOT TRUE) AS bad_day_rows,
    count(*) FILTER (lowest_band < 0) AS negative_rows,
    count(*) FILTER ((band_sum = total_kwh) IS NOT TRUE) AS bad_total_rows,
    count(*) FILTER (received_at::DATE - billing_period_end > 10) AS late_rows
FROM usage_versions u
LEFT JOIN connections c ON c.icp_id = u.icp_id
GROUP BY ALL
