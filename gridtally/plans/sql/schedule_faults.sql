-- The checks that the approved price schedule fails.
SELECT 'rate_buildup' AS test_id FROM price_schedule
WHERE (abs(distribution_price + pass_through_recoverable_price + transmission_price - delivery_price) <= 0.000101)
    IS NOT TRUE
UNION
SELECT 'units' FROM price_schedule
WHERE unit IS DISTINCT FROM if(component_name = 'Fixed Daily Charge', '$/con/day', '$/kWh')
