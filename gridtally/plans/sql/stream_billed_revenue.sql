SELECT
    posted_at::DATE AS posting_date,
    retailer_id,
    count(*) AS line_count,
    sum(system_charge_unrounded)::DECIMAL(23, 8) AS billed_amount,
    count(*) FILTER (abs(system_charge_unrounded - recalculated_charge) > 0.00001) AS calculation_error_lines
FROM billed_lines
GROUP BY ALL
