SELECT
    consumption_id, icp_id, retailer_id, price_category_code, region,
    billing_month, billing_period_start, billing_period_end, icp_days,
    unnest(['Fixed Daily Charge', 'Weekend', 'Peak', 'Shoulder', 'Off Peak', 'Super Off Peak']) AS component_name,
    unnest([icp_days::DECIMAL(12, 3), weekend_kwh, peak_kwh, shoulder_kwh, off_peak_kwh, super_off_peak_kwh]) AS quantity,
    unnest(['connection days', 'kWh', 'kWh', 'kWh', 'kWh', 'kWh']) AS quantity_unit
FROM current_usage
LEFT JOIN connections USING (icp_id)
