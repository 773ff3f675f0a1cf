WITH priced AS (
    SELECT consumption_id
    FROM current_usage JOIN connections USING (icp_id) JOIN price_schedule USING (price_category_code)
    WHERE billing_period_start BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
        AND billing_period_end BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
),
looked_up AS (
    SELECT
        *,
        billing_month IN (SELECT billing_month FROM controlled_months) AS known_month,
        icp_id IN (SELECT icp_id FROM icp_master) AS known_connection,
        retailer_id IN (SELECT retailer_id FROM retailer_master) AS known_retailer,
        consumption_id IN (SELECT consumption_id FROM priced) AS has_rate
    FROM current_usage
    LEFT JOIN connections USING (icp_id)
)
SELECT
    consumption_id, icp_id, billing_month, received_at,
    concat_ws(
        ',',
        if(calculated_days + icp_days + band_sum + total_kwh IS NULL, 'MISSING_VALUE', NULL),
        if(icp_days != calculated_days, 'BAD_DAYS', NULL),
        if(lowest_band < 0, 'NEGATIVE_USAGE', NULL),
        if(band_sum != total_kwh, 'BAND_TOTAL', NULL),
        if(NOT known_month, 'BAD_MONTH', NULL),
        if(NOT known_connection, 'UNKNOWN_ICP', NULL),
        if(known_connection AND known_retailer IS NOT TRUE, 'UNKNOWN_RETAILER', NULL),
        if(known_connection AND NOT has_rate, 'NO_RATE', NULL)
    ) AS reasons
FROM looked_up
WHERE reasons != ''
