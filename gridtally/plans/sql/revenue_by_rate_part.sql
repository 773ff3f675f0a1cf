WITH lines AS (
    SELECT billing_month, component_name, quantity::DECIMAL(20, 3) AS quantity, p.* EXCLUDE (component_name)
    FROM expected_billing_detail
    JOIN price_schedule p USING (price_year, price_category_code, component_name)
    WHERE quantity IS NOT NULL
)
SELECT
    billing_month,
    component_name,
    sum(quantity)::DECIMAL(22, 3) AS total_quantity,
    round_even(sum(quantity * distribution_price), 2)::DECIMAL(18, 2) AS distribution_revenue,
    round_even(sum(quantity * pass_through_recoverable_price), 2)::DECIMAL(18, 2) AS pass_through_revenue,
    round_even(sum(quantity * transmission_price), 2)::DECIMAL(18, 2) AS transmission_revenue,
    round_even(sum(quantity * delivery_price), 2)::DECIMAL(18, 2) AS expected_revenue,
    (expected_revenue - distribution_revenue - pass_through_revenue - transmission_revenue)::DECIMAL(18, 2) AS unallocated
FROM lines
GROUP BY billing_month, component_name
