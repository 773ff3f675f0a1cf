SELECT
    draft_id, line_no, price_year, component_name, unit,
    if(component_name = 'Fixed Daily Charge', '$/con/day', '$/kWh') AS expected_unit
FROM price_drafts
WHERE unit IS NULL OR unit != expected_unit
