WITH lines AS (
    SELECT
        retailer_id,
        expected_charge_unrounded AS charge,
        coalesce(quantity::DECIMAL(20, 3) * (e.delivery_price - p.delivery_price), 0) AS rise,
        billing_month >= '2026' AS is_later,
        count(DISTINCT is_later) OVER (PARTITION BY icp_id) = 2 AS continuing
    FROM expected_billing_detail e
    LEFT JOIN (SELECT * FROM price_schedule WHERE price_year = 2025) p USING (price_category_code, component_name)
    WHERE charge IS NOT NULL AND billing_month IN ('2025-04', '2025-05', '2026-04', '2026-05')
),
effects AS (
    SELECT
        retailer_id,
        sum(if(is_later, 0, charge)) AS base,
        sum(if(is_later AND continuing, rise, 0)) AS price,
        sum(if(is_later AND NOT continuing, charge, 0)) AS gained,
        -sum(if(is_later OR continuing, 0, charge)) AS lost,
        sum(if(is_later, charge, 0)) AS later
    FROM lines
    GROUP BY ALL
)
SELECT
    retailer_id,
    round_even(base, 2)::DECIMAL(18, 2) AS base_revenue,
    round_even(price, 2)::DECIMAL(18, 2) AS price_effect,
    round_even(later - base - price - gained - lost, 2)::DECIMAL(18, 2) AS volume_effect,
    round_even(gained, 2)::DECIMAL(18, 2) AS gained_effect,
    round_even(lost, 2)::DECIMAL(18, 2) AS lost_effect,
    round_even(later, 2)::DECIMAL(18, 2) AS later_revenue
FROM effects
