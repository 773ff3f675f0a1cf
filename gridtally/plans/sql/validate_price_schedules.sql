WITH failures(draft_id, check_name, failures) AS (
    SELECT draft_id, 'row_count', abs(count(*) - 48) FROM price_drafts GROUP BY draft_id
    UNION ALL SELECT draft_id, 'unique_codes', count(*) - 1 FROM price_drafts GROUP BY draft_id, price_year, component_code
    UNION ALL SELECT draft_id, unnest(['completeness', 'rate_buildup', 'units', 'effective_dates']), 0 FROM price_drafts
    UNION ALL SELECT draft_id, 'completeness', 1 FROM schedule_completeness
    UNION ALL SELECT draft_id, 'rate_buildup', 1 FROM rate_buildup_check
    UNION ALL SELECT draft_id, 'units', 1 FROM schedule_unit_check
    UNION ALL SELECT draft_id, 'effective_dates', 1 FROM schedule_window_check
)
SELECT
    draft_id,
    check_name,
    sum(failures)::BIGINT AS failure_count,
    if(sum(failures) = 0, 'PASS', 'FAIL') AS test_status,
    max(sum(failures)) OVER (PARTITION BY draft_id) = 0 AS draft_accepted
FROM failures
GROUP BY draft_id, check_name
