WITH faulty AS (SELECT * FROM audited_bills WHERE audited_exception_type != 'NO_ISSUE'),
counts(test_id, failures) AS (
    SELECT 'S01', abs(count(DISTINCT consumption_id) - (SELECT count(*) FROM statements)) FROM billed_lines
    UNION ALL SELECT 'S02', abs(count(*) - (SELECT coalesce(sum(system_line_count), 0) FROM statements)) FROM billed_lines
    UNION ALL SELECT 'S03', count(*) FROM faulty ANTI JOIN statements USING (consumption_id)
    UNION ALL SELECT 'S04', 5 - count(DISTINCT audited_exception_type) FROM faulty
        WHERE audited_exception_type IN (
            'CALCULATION_ERROR', 'INCORRECT_ICP_DAYS', 'WRONG_PRICE_CATEGORY', 'OLD_PRICE_APPLIED', 'DUPLICATE_CONSUMPTION'
        )
    UNION ALL SELECT 'S05', count(*) FROM faulty WHERE (abs(audited_financial_impact) > 0.01) IS NOT TRUE
    UNION ALL SELECT 'S06', count(*) FROM billed_lines WHERE system_charge_unrounded IS NULL
    UNION ALL SELECT 'S07', count(*) - count(DISTINCT system_line_id) FROM system_billing_detail
)
SELECT
    test_id, failures::BIGINT AS failure_count, if(failures = 0, 'PASS', 'FAIL') AS test_status,
    format('{}: {:,}', failures_are, failure_count) AS detail
FROM counts
JOIN check_descriptions USING (test_id)
