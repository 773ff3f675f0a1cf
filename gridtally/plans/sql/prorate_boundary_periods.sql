WITH segments AS (
    SELECT
        consumption_id,
        price_year,
        greatest(billing_period_start, effective_from) AS segment_start,
        least(billing_period_end, effective_to) AS segment_end,
        (segment_end - segment_start + 1)::INTEGER AS segment_days,
        calculated_days AS period_days
    FROM current_usage, (SELECT DISTINCT price_year, effective_from, effective_to FROM price_schedule)
    WHERE calculated_days > 0 AND segment_days > 0
    QUALIFY count(*) OVER (PARTITION BY consumption_id) > 1
),
-- Whole numbers keep the division exact: the charge in units of 0.00001 is amount / divisor.
fractions AS (
    SELECT
        s.*,
        (sum(quantity::DECIMAL(20, 3) * delivery_price) * 100000000)::HUGEINT * segment_days AS amount,
        period_days * 1000::HUGEINT AS divisor
    FROM segments s
    JOIN charge_quantities USING (consumption_id)
    LEFT JOIN price_schedule USING (price_year, price_category_code, component_name)
    GROUP BY s.consumption_id, s.price_year, segment_start, segment_end, segment_days, period_days
),
rounded AS (
    SELECT *, abs(amount) // divisor AS whole, (2 * (abs(amount) % divisor) + whole % 2 > divisor)::INTEGER AS carry
    FROM fractions
)
SELECT
    * EXCLUDE (amount, divisor, whole, carry),
    ((sign(amount) * (whole + carry))::DECIMAL(25, 0) * 0.00001)::DECIMAL(20, 5) AS prorated_charge
FROM rounded
