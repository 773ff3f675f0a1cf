-- Six priced lines for each bill whose whole period lies in one price year of its connection's category.
-- The register is joined before the latest version is picked, so the lines stay partitioned by bill.
-- The map :slices says, by the hash of a bulk supply's id, over how many tasks to spread its usage in that join.
WITH register AS (
    SELECT *, explode(sequence(0, coalesce(try_element_at(:slices, xxhash64(icp_id)), 1) - 1)) AS slice
    FROM (SELECT DISTINCT icp_id, retailer_id, price_category_code, region FROM icp_master)
),
sliced AS (
    SELECT *, pmod(hash(consumption_id, received_at), coalesce(try_element_at(:slices, xxhash64(icp_id)), 1)) AS slice
    FROM monthly_consumption
),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY consumption_id ORDER BY received_at DESC) AS age
    FROM sliced
    LEFT JOIN register USING (icp_id, slice)
),
measured AS (
    SELECT *
    FROM (SELECT * FROM versions WHERE age = 1)
    LATERAL VIEW stack(
        6,
        'Fixed Daily Charge', CAST(icp_days AS DECIMAL(12, 3)), 'connection days',
        'Weekend', weekend_kwh, 'kWh',
        'Peak', peak_kwh, 'kWh',
        'Shoulder', shoulder_kwh, 'kWh',
        'Off Peak', off_peak_kwh, 'kWh',
        'Super Off Peak', super_off_peak_kwh, 'kWh'
    ) AS component_name, quantity, quantity_unit
)
SELECT
    consumption_id, icp_id, retailer_id, price_category_code, region,
    billing_month, billing_period_start, billing_period_end, icp_days,
    price_year, component_name, component_code, quantity, quantity_unit, delivery_price, unit AS price_unit,
    quantity * delivery_price AS expected_charge_unrounded
FROM measured
JOIN price_schedule USING (price_category_code, component_name)
WHERE billing_period_start BETWEEN effective_from AND coalesce(effective_to, billing_period_start)
    AND (effective_to IS NULL OR billing_period_end <= effective_to)
