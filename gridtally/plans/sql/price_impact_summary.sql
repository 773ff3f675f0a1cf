SELECT
    grouping(billing_month) = 1 AS is_total,
    billing_month,
    count(*) AS bill_count,
    count(price_change_impact) AS priced_bill_count,
    round_even(sum(price_change_impact), 2)::DECIMAL(18, 2) AS total_impact
FROM price_impact
GROUP BY ROLLUP (billing_month)
