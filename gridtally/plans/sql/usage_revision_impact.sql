WITH lines AS (
    SELECT
        *,
        unnest(['Fixed Daily Charge', 'Weekend', 'Peak', 'Shoulder', 'Off Peak', 'Super Off Peak']) AS component_name,
        unnest([icp_days::DECIMAL(20, 3), weekend_kwh, peak_kwh, shoulder_kwh, off_peak_kwh, super_off_peak_kwh]) AS quantity
    FROM usage_versions
    LEFT JOIN connections USING (icp_id)
),
versions AS (
    SELECT consumption_id, received_at, retailer_id, billing_month, total_kwh, sum(quantity * delivery_price) AS charge
    FROM lines l
    LEFT JOIN price_schedule p
        ON p.price_category_code = l.price_category_code AND p.component_name = l.component_name
        AND billing_period_start BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
    GROUP BY ALL
),
changes AS (
    SELECT
        retailer_id, billing_month,
        total_kwh - first_value(total_kwh) OVER history AS kwh,
        charge - first_value(charge) OVER history AS revenue
    FROM versions
    WINDOW history AS (PARTITION BY consumption_id ORDER BY received_at)
    QUALIFY row_number() OVER history > 1 AND lead(received_at) OVER history IS NULL
)
SELECT
    retailer_id,
    billing_month,
    count(*) AS revised_bills,
    coalesce(sum(kwh), 0)::DECIMAL(22, 3) AS kwh_change,
    round_even(sum(greatest(revenue, 0)), 2)::DECIMAL(18, 2) AS revenue_added,
    round_even(sum(greatest(-revenue, 0)), 2)::DECIMAL(18, 2) AS revenue_removed,
    round_even(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS revenue_change
FROM changes
GROUP BY retailer_id, billing_month
