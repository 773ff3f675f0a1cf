-- The lines of each bill, summed exactly and then rounded once.
WITH summed AS (
    SELECT
        consumption_id, icp_id, retailer_id, price_category_code, region,
        billing_month, billing_period_start, billing_period_end, icp_days, price_year,
        count(*) AS component_count,
        CAST(sum(expected_charge_unrounded) AS DECIMAL(23, 8)) AS expected_delivery_charge_unrounded
    FROM sql_expected_lines
    GROUP BY ALL
)
SELECT *, CAST(bround(expected_delivery_charge_unrounded, 2) AS DECIMAL(18, 2)) AS expected_delivery_charge
FROM summed
