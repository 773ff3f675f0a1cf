SELECT * EXCLUDE (band_sum, lowest_band, calculated_days)
FROM current_usage
JOIN (
    SELECT consumption_id, min(received_at) AS first_received_at, count(DISTINCT received_at) AS version_count
    FROM monthly_consumption GROUP BY ALL
) USING (consumption_id)
