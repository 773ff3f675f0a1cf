SELECT
    consumption_id,
    component_name,
    max(system_line_id) FILTER (place = 1) AS first_line_id,
    max(posted_at) FILTER (place = 2) AS duplicated_at,
    count(*) AS line_count,
    coalesce(sum(system_charge_unrounded) FILTER (place > 1), 0)::DECIMAL(23, 8) AS surplus_charge
FROM (
    SELECT *, row_number() OVER (PARTITION BY consumption_id, component_name ORDER BY posted_at, system_line_id) AS place
    FROM billed_lines
)
GROUP BY ALL
HAVING count(*) > 1
