SELECT
    consumption_id, received_at, band_sum::DECIMAL(22, 3) AS band_sum, total_kwh,
    (band_sum - total_kwh)::DECIMAL(22, 3) AS difference,
    (abs(band_sum - total_kwh) <= 0.001) IS NOT TRUE AS beyond_tolerance
FROM usage_versions
WHERE (band_sum = total_kwh) IS NOT TRUE
