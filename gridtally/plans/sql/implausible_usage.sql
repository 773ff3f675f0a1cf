WITH readings AS (
    SELECT
        *,
        quantile_disc((1000000 * total_kwh::DECIMAL(22, 3))::BIGINT // icp_days, 0.5)
            OVER (PARTITION BY icp_id) AS middle,
        count(*) OVER (PARTITION BY icp_id) AS reading_count
    FROM current_usage
    WHERE icp_days > 0 AND total_kwh >= 0
)
SELECT
    consumption_id, icp_id, billing_month, icp_days, total_kwh,
    (middle::DECIMAL(30, 0) * icp_days * 0.000001)::DECIMAL(22, 3) AS usual_kwh,
    CASE
        WHEN total_kwh = 0 THEN 'ZERO'
        WHEN total_kwh * 5 < usual_kwh THEN 'LOW'
        WHEN total_kwh > usual_kwh * 5 THEN 'HIGH'
    END AS finding
FROM readings
WHERE reading_count >= 3 AND middle > 0 AND finding IS NOT NULL
