WITH bills AS (
    SELECT *
    FROM calculate_expected_billing
    JOIN (SELECT consumption_id, sum(expected_charge_unrounded) AS line_sum FROM expected_billing_detail GROUP BY ALL)
        USING (consumption_id)
),
ids AS (SELECT DISTINCT consumption_id FROM monthly_consumption),
counts(test_id, failures) AS (
    SELECT 'B01', abs(count(*) - 6 * (SELECT count(*) FROM ids)) FROM expected_billing_detail
    UNION ALL SELECT 'B02', abs(count(*) - (SELECT count(*) FROM ids)) FROM bills
    UNION ALL SELECT 'B03', count(*) FROM expected_billing_detail WHERE delivery_price IS NULL
    UNION ALL SELECT 'B04', count(*) FROM expected_billing_detail WHERE NOT price_effective_for_period
    UNION ALL SELECT 'B05', count(*) FROM expected_billing_detail
        WHERE unit IS DISTINCT FROM if(quantity_unit = 'kWh', '$/kWh', '$/con/day')
    UNION ALL SELECT 'B06', count(*) FROM bills WHERE component_count != 6
    UNION ALL SELECT 'B07', count(*) FROM bills WHERE line_sum IS DISTINCT FROM expected_delivery_charge_unrounded
    UNION ALL SELECT 'B08', count(*) FROM bills
        WHERE (price_year = year(billing_period_start) - if(month(billing_period_start) < 4, 1, 0)) IS NOT TRUE
    UNION ALL SELECT 'B09', count(*) FROM expected_billing_detail
        WHERE component_name = 'Super Off Peak' AND (delivery_price = 0 AND expected_charge_unrounded = 0) IS NOT TRUE
    UNION ALL SELECT 'B10', count(*) FROM ids
        WHERE (SELECT count(*) FROM bills WHERE bills.consumption_id = ids.consumption_id) != 1
)
SELECT
    test_id, failures::BIGINT AS failure_count, if(failures = 0, 'PASS', 'FAIL') AS test_status,
    format('{}: {:,}', failures_are, failure_count) AS detail
FROM counts
JOIN check_descriptions USING (test_id)
