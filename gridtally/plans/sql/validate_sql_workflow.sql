WITH counts(test_id, failures) AS (
    SELECT 'SQL01', abs(count(*) - (SELECT count(*) FROM calculate_expected_billing)) FROM sql_expected_bills
    UNION ALL SELECT 'SQL02', count(*) FROM compare_results WHERE match_status != 'both'
    UNION ALL SELECT 'SQL03', count(*) FROM compare_results
        WHERE match_status = 'both' AND (absolute_difference > 0.0000001 OR (sql_amount IS NULL) != (main_amount IS NULL))
    UNION ALL SELECT 'SQL04', count(*) FROM sql_expected_bills WHERE component_count != 6
    UNION ALL SELECT 'SQL05', abs(count(*) - (SELECT count(*) FROM reconcile_billing)) FROM sql_reconciliation
    UNION ALL SELECT 'SQL06', abs(count(*) - (SELECT count(*) FROM exception_log)) FROM sql_reconciliation
        WHERE validation_status = 'REVIEW'
    UNION ALL SELECT 'SQL07', abs(count(*) - (SELECT count(*) FROM monthly_performance)) FROM sql_monthly_performance
    UNION ALL SELECT 'SQL08', sum(failure_count) FROM sql_data_quality
)
SELECT
    test_id, failures::BIGINT AS failure_count, if(failures = 0, 'PASS', 'FAIL') AS test_status,
    format('{}: {:,}', failures_are, failure_count) AS detail
FROM counts
JOIN check_descriptions USING (test_id)
