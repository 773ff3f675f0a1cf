SELECT
    audited_exception_type,
    count(*) AS audited_count,
    count(validation_status) AS matched_count,
    count(*) FILTER (detected_issue_type = audited_exception_type) AS correct_count,
    count(*) FILTER (audited_exception_type = 'NO_ISSUE' AND detected_issue_type != 'NO_ISSUE') AS false_positive_count,
    count(*) FILTER (audited_exception_type != 'NO_ISSUE' AND coalesce(detected_issue_type, 'NO_ISSUE') = 'NO_ISSUE')
        AS false_negative_count,
    count(*) FILTER (round_even(billing_variance_unrounded, 5)::DECIMAL(20, 5) = audited_financial_impact)
        AS impact_equal_count
FROM audited_bills
LEFT JOIN reconcile_billing USING (consumption_id)
GROUP BY audited_exception_type
