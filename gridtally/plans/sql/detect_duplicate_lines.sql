SELECT
    system_line_id, consumption_id, component_name, system_charge_unrounded,
    count(*) OVER (PARTITION BY consumption_id, component_name) AS line_count
FROM billed_lines
QUALIFY line_count > 1
