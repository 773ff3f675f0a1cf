WITH audited AS (SELECT * FROM audited_bills JOIN reconcile_billing USING (consumption_id)),
faulty AS (SELECT * FROM audited WHERE audited_exception_type != 'NO_ISSUE'),
counts(test_id, failures) AS (
    SELECT 'R01', abs(count(*) - (SELECT count(*) FROM current_usage)) FROM reconcile_billing
    UNION ALL SELECT 'R02', count(*) FROM reconcile_billing WHERE match_status != 'both'
    UNION ALL SELECT 'R03', count(*) FROM faulty WHERE validation_status = 'PASS'
    UNION ALL SELECT 'R04', count(*) FROM audited
        WHERE audited_exception_type = 'NO_ISSUE' AND validation_status = 'REVIEW'
    UNION ALL SELECT 'R05', count(*) FROM audited_bills ANTI JOIN reconcile_billing USING (consumption_id)
        WHERE audited_exception_type != 'NO_ISSUE'
    UNION ALL SELECT 'R06', count(*) FROM faulty WHERE detected_issue_type IS DISTINCT FROM audited_exception_type
    UNION ALL SELECT 'R07', coalesce(sum(false_positive_count), 0) FROM score_detection
    UNION ALL SELECT 'R08', coalesce(sum(false_negative_count), 0) FROM score_detection
    UNION ALL SELECT 'R09', count(*) FROM check_rollup
    UNION ALL SELECT 'R10', count(*) FROM faulty
        WHERE (round_even(billing_variance_unrounded, 5)::DECIMAL(20, 5) = audited_financial_impact) IS NOT TRUE
    UNION ALL SELECT 'R11', count(*) FROM reconcile_billing WHERE total_kwh IS NULL
)
SELECT
    test_id, failures::BIGINT AS failure_count, if(failures = 0, 'PASS', 'FAIL') AS test_status,
    format('{}: {:,}', failures_are, failure_count) AS detail
FROM counts
JOIN check_descriptions USING (test_id)
