SELECT
    retailer_id,
    CASE
        WHEN age <= 30 THEN 'up to 30 days' WHEN age <= 60 THEN '31 to 60 days' WHEN age <= 90 THEN '61 to 90 days'
        WHEN age > 90 THEN 'over 90 days' ELSE 'undated'
    END AS age_band,
    count(*) AS bill_count,
    count(*) FILTER (expected_delivery_charge_unrounded IS NULL) AS unpriced_bill_count,
    round_even(coalesce(sum(expected_delivery_charge_unrounded), 0), 2)::DECIMAL(18, 2) AS unbilled_revenue
FROM (SELECT *, DATE '2026-05-31' - billing_period_end AS age FROM calculate_expected_billing)
ANTI JOIN statements USING (consumption_id)
GROUP BY ALL
