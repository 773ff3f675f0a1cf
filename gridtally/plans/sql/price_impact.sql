WITH totals AS (
    SELECT
        consumption_id, icp_id, retailer_id, price_category_code, region, billing_month,
        if(count(o.delivery_price) = 6, sum(quantity::DECIMAL(20, 3) * o.delivery_price), NULL)::DECIMAL(23, 8) AS at_old,
        if(count(n.delivery_price) = 6, sum(quantity::DECIMAL(20, 3) * n.delivery_price), NULL)::DECIMAL(23, 8) AS at_new
    FROM charge_quantities
    LEFT JOIN (SELECT * FROM price_schedule WHERE price_year = 2025) o USING (price_category_code, component_name)
    LEFT JOIN (SELECT * FROM price_schedule WHERE price_year = 2026) n USING (price_category_code, component_name)
    WHERE billing_month IN ('2026-04', '2026-05')
    GROUP BY ALL
)
SELECT
    * EXCLUDE (at_old, at_new),
    round_even(at_old, 5)::DECIMAL(20, 5) AS charge_at_old_rates,
    round_even(at_new, 5)::DECIMAL(20, 5) AS charge_at_new_rates,
    round_even(at_new - at_old, 5)::DECIMAL(20, 5) AS price_change_impact,
    round_even((100 * (at_new - at_old) / nullif(at_old, 0))::DECIMAL(30, 10), 2)::DECIMAL(18, 2) AS price_change_impact_pct
FROM totals
