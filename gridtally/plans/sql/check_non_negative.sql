SELECT consumption_id, received_at, count(*)::INTEGER AS negative_cells, sum(kwh)::DECIMAL(22, 3) AS negative_kwh
FROM (
    SELECT *, unnest([weekend_kwh, peak_kwh, shoulder_kwh, off_peak_kwh, super_off_peak_kwh]) AS kwh FROM usage_versions
)
WHERE kwh < 0
GROUP BY ALL
