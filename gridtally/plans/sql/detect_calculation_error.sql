SELECT
    system_line_id, consumption_id, component_name, system_charge_unrounded, recalculated_charge,
    (system_charge_unrounded - recalculated_charge)::DECIMAL(23, 8) AS difference
FROM billed_lines
WHERE abs(difference) > 0.00001
