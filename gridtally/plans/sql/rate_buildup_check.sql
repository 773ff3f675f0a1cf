SELECT
    draft_id, line_no, price_year, component_code, delivery_price,
    (distribution_price + pass_through_recoverable_price + transmission_price)::DECIMAL(20, 5) AS parts_sum,
    (parts_sum - delivery_price)::DECIMAL(20, 5) AS difference
FROM price_drafts
WHERE difference IS NULL OR abs(difference) > 0.000101
