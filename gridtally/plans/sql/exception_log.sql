SELECT
    printf('ISS%03d', row_number() OVER (ORDER BY billing_period_start NULLS LAST, icp_id NULLS LAST, consumption_id))
        AS issue_id,
    consumption_id, icp_id, retailer_id, billing_month, price_category_code,
    expected_delivery_charge, system_billed_amount, billing_variance, variance_direction, detected_issue_type,
    CASE
        WHEN absolute_variance > 20 THEN 'High' WHEN absolute_variance > 5 THEN 'Medium' WHEN absolute_variance >= 0 THEN 'Low'
    END AS priority,
    -- What an investigator is asked to do about each root cause.
    CASE detected_issue_type
        WHEN 'OLD_PRICE_APPLIED' THEN 'Correct price version and rebill affected record'
        WHEN 'WRONG_PRICE_CATEGORY' THEN 'Confirm ICP category, correct master data and rebill'
        WHEN 'INCORRECT_ICP_DAYS' THEN 'Correct billable day count and recalculate fixed charge'
        WHEN 'DUPLICATE_CONSUMPTION' THEN 'Remove duplicate component and rerun billing validation'
        WHEN 'CALCULATION_ERROR' THEN 'Investigate calculation routine and recalculate charge'
    END AS recommended_action,
    'Open - Review Required' AS issue_status
FROM reconcile_billing
WHERE validation_status = 'REVIEW'
