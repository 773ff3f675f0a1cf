WITH bills AS (
    SELECT e.*, total_kwh FROM calculate_expected_billing e JOIN current_usage USING (consumption_id)
    WHERE e.billing_month IN (SELECT billing_month FROM controlled_months)
),
cells AS (
    SELECT
        r.retailer_id, m.billing_month, first_day,
        count(consumption_id) AS bill_count,
        coalesce(sum(total_kwh), 0)::DECIMAL(22, 3) AS total_kwh,
        round_even(coalesce(sum(expected_delivery_charge_unrounded), 0), 2)::DECIMAL(18, 2) AS expected_revenue
    FROM (SELECT DISTINCT retailer_id FROM bills) r
    JOIN controlled_months m ON true
    LEFT JOIN bills b ON b.retailer_id IS NOT DISTINCT FROM r.retailer_id AND b.billing_month = m.billing_month
    GROUP BY r.retailer_id, m.billing_month, first_day
)
SELECT
    * EXCLUDE first_day,
    (expected_revenue - lag(expected_revenue, 1) OVER history)::DECIMAL(18, 2) AS change_on_month,
    (expected_revenue - lag(expected_revenue, 12) OVER history)::DECIMAL(18, 2) AS change_on_year,
    (sum(expected_revenue) OVER (PARTITION BY retailer_id, year(first_day - INTERVAL 3 MONTH) ORDER BY first_day))
        ::DECIMAL(18, 2) AS revenue_year_to_date
FROM cells
WINDOW history AS (PARTITION BY retailer_id ORDER BY first_day)
