WITH bills AS (
    SELECT
        draft_id, retailer_id, consumption_id,
        sum(expected_charge_unrounded) AS approved,
        sum(quantity::DECIMAL(20, 3) * d.delivery_price) AS proposed
    FROM expected_billing_detail
    JOIN price_drafts d USING (price_year, price_category_code, component_name)
    WHERE price_year = 2026 AND expected_charge_unrounded IS NOT NULL
        AND draft_id IN (SELECT draft_id FROM validate_price_schedules WHERE draft_accepted)
    GROUP BY ALL
)
SELECT
    draft_id,
    retailer_id,
    count(*) AS bill_count,
    round_even(sum(approved), 2)::DECIMAL(18, 2) AS approved_revenue,
    round_even(sum(proposed), 2)::DECIMAL(18, 2) AS draft_revenue,
    round_even(sum(proposed - approved), 2)::DECIMAL(18, 2) AS revenue_change,
    count(*) FILTER (proposed - approved > 0.01) AS bills_paying_more,
    round_even(max(proposed - approved), 2)::DECIMAL(18, 2) AS largest_change
FROM bills
GROUP BY draft_id, retailer_id
