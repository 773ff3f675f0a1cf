SELECT
    consumption_id,
    count(*) AS system_line_count,
    sum(system_charge_unrounded)::DECIMAL(23, 8) AS system_billed_amount_unrounded,
    round_even(sum(system_charge_unrounded), 2)::DECIMAL(18, 2) AS system_billed_amount
FROM billed_lines
GROUP BY consumption_id
