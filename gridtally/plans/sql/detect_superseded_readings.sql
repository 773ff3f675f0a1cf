WITH billed AS (
    SELECT
        consumption_id,
        min(posted_at) AS billed_at,
        max(system_quantity) FILTER (component_name = 'Fixed Daily Charge') AS icp_days,
        max(system_quantity) FILTER (component_name = 'Weekend') AS weekend_kwh,
        max(system_quantity) FILTER (component_name = 'Peak') AS peak_kwh,
        max(system_quantity) FILTER (component_name = 'Shoulder') AS shoulder_kwh,
        max(system_quantity) FILTER (component_name = 'Off Peak') AS off_peak_kwh,
        max(system_quantity) FILTER (component_name = 'Super Off Peak') AS super_off_peak_kwh
    FROM billed_lines
    JOIN components USING (component_name)
    GROUP BY consumption_id
)
SELECT
    consumption_id,
    billed_at,
    v.received_at AS billed_version_at,
    v.total_kwh AS billed_version_kwh,
    c.received_at AS current_version_at,
    c.total_kwh AS current_version_kwh,
    c.received_at < billed_at AS revised_before_billing
FROM billed b
JOIN usage_versions v USING (consumption_id)
JOIN current_usage c USING (consumption_id)
WHERE [b.icp_days, b.weekend_kwh, b.peak_kwh, b.shoulder_kwh, b.off_peak_kwh, b.super_off_peak_kwh]
    IS NOT DISTINCT FROM [v.icp_days, v.weekend_kwh, v.peak_kwh, v.shoulder_kwh, v.off_peak_kwh, v.super_off_peak_kwh]
QUALIFY v.received_at = max(v.received_at) OVER (PARTITION BY consumption_id) AND v.received_at < c.received_at
