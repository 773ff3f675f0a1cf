SELECT
    retailer_id,
    billing_month,
    count(*) AS row_count,
    count(*) FILTER ((icp_days = calculated_days AND band_sum = total_kwh AND lowest_band >= 0) IS NOT TRUE) AS failed_rows,
    if(failed_rows = 0, 'PUBLISHED', 'BLOCKED') AS batch_status,
    if(failed_rows = 0, count(*), 0) AS published_rows,
    if(failed_rows = 0, sum(total_kwh), NULL)::DECIMAL(22, 3) AS published_kwh
FROM current_usage
LEFT JOIN connections USING (icp_id)
GROUP BY retailer_id, billing_month
