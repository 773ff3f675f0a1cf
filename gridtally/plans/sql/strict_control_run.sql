WITH stages(stage_no, stage_name) AS (
    VALUES (1, 'schedule'), (2, 'inputs'), (3, 'rating'), (4, 'billed_feed'), (5, 'reconciliation'),
        (6, 'reporting'), (7, 'sql')
),
failed(stage_no, test_id) AS (
    SELECT 1, test_id FROM schedule_faults
    UNION ALL SELECT 2, test_id FROM validate_inputs WHERE failure_count > 0
    UNION ALL SELECT 3, test_id FROM validate_billing WHERE failure_count > 0
    UNION ALL SELECT 4, test_id FROM accept_billed_feed WHERE failure_count > 0
    UNION ALL SELECT 5, test_id FROM validate_reconciliation WHERE failure_count > 0
    UNION ALL SELECT 6, test_id FROM validate_reports WHERE failure_count > 0
    UNION ALL SELECT 7, test_id FROM validate_sql_workflow WHERE failure_count > 0
),
first_failure AS (
    SELECT stage_no, string_agg(test_id, ',' ORDER BY test_id) AS failed_checks
    FROM failed GROUP BY stage_no ORDER BY stage_no LIMIT 1
)
SELECT
    stage_no,
    stage_name,
    CASE
        WHEN failed_checks IS NOT NULL THEN 'FAILED'
        WHEN stage_no > (SELECT stage_no FROM first_failure) THEN 'SKIPPED'
        ELSE 'PASSED'
    END AS stage_status,
    failed_checks
FROM stages
LEFT JOIN first_failure USING (stage_no)
