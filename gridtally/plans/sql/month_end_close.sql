WITH closes AS (
    SELECT close_month, lag(close_month) OVER (ORDER BY close_month) AS previous_close
    FROM (
        SELECT strftime(received_at, '%Y-%m') AS close_month FROM monthly_consumption
        UNION SELECT strftime(issued_at, '%Y-%m') FROM system_billing
    )
),
rated_versions AS (
    SELECT consumption_id, received_at, billing_month, sum(delivery_price * CASE component_name
        WHEN 'Fixed Daily Charge' THEN icp_days WHEN 'Weekend' THEN weekend_kwh WHEN 'Peak' THEN peak_kwh
        WHEN 'Shoulder' THEN shoulder_kwh WHEN 'Off Peak' THEN off_peak_kwh ELSE super_off_peak_kwh
    END::DECIMAL(20, 3)) AS expected
    FROM usage_versions
    LEFT JOIN connections c USING (icp_id)
    LEFT JOIN price_schedule p ON p.price_category_code = c.price_category_code
        AND billing_period_start BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
    GROUP BY ALL
),
known_usage AS (
    SELECT * FROM closes JOIN rated_versions ON strftime(received_at, '%Y-%m') <= close_month
    QUALIFY received_at = max(received_at) OVER (PARTITION BY close_month, consumption_id)
),
known_statements AS (
    SELECT *, system_billed_amount_unrounded AS billed
    FROM closes JOIN statements ON strftime(issued_at, '%Y-%m') <= close_month
),
figures AS (
    SELECT
        close_month, coalesce(u.billing_month, s.billing_month) AS billing_month, count(*) AS bills,
        count(*) FILTER ((abs(billed - expected) <= 0.01) IS NOT TRUE) AS exceptions,
        sum(expected) AS expected, sum(billed) AS billed, sum(expected) FILTER (issued_at IS NULL) AS unbilled
    FROM known_usage u FULL JOIN known_statements s USING (close_month, consumption_id)
    GROUP BY ALL
),
earlier AS (
    SELECT closes.close_month, billing_month, expected, billed
    FROM closes JOIN figures ON figures.close_month = previous_close
)
SELECT
    close_month, billing_month, coalesce(bills, 0) AS bill_count, coalesce(exceptions, 0) AS exception_count,
    coalesce(figures.expected, 0)::DECIMAL(23, 8) AS expected_revenue,
    coalesce(figures.billed, 0)::DECIMAL(23, 8) AS system_billed_revenue,
    coalesce(unbilled, 0)::DECIMAL(23, 8) AS unbilled_revenue,
    (expected_revenue - coalesce(earlier.expected, 0))::DECIMAL(23, 8) AS expected_movement,
    (system_billed_revenue - coalesce(earlier.billed, 0))::DECIMAL(23, 8) AS billed_movement
FROM figures FULL JOIN earlier USING (close_month, billing_month)
