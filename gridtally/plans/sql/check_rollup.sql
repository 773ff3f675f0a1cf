SELECT
    consumption_id,
    coalesce(t.system_line_count, 0) AS line_count,
    t.system_billed_amount_unrounded AS line_sum,
    s.system_billed_amount_unrounded AS stated_amount,
    (stated_amount - line_sum)::DECIMAL(23, 8) AS difference
FROM billed_totals t
FULL JOIN statements s USING (consumption_id)
WHERE difference IS NULL OR difference != 0
