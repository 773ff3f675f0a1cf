WITH flagged AS (
    SELECT
        consumption_id,
        consumption_id IN (SELECT consumption_id FROM detect_duplicate_lines) AS has_duplicate,
        consumption_id IN (SELECT consumption_id FROM detect_wrong_version) AS has_wrong_version,
        consumption_id IN (SELECT consumption_id FROM detect_wrong_category) AS has_wrong_category,
        consumption_id IN (SELECT consumption_id FROM detect_wrong_days) AS has_wrong_days,
        consumption_id IN (SELECT consumption_id FROM detect_calculation_error) AS has_calculation_error
    FROM (SELECT DISTINCT consumption_id FROM system_billing_detail)
)
SELECT *, CASE
    WHEN has_calculation_error THEN 'CALCULATION_ERROR'
    WHEN has_wrong_days THEN 'INCORRECT_ICP_DAYS'
    WHEN has_wrong_category THEN 'WRONG_PRICE_CATEGORY'
    WHEN has_wrong_version THEN 'OLD_PRICE_APPLIED'
    WHEN has_duplicate THEN 'DUPLICATE_CONSUMPTION'
    ELSE 'NO_ISSUE'
END AS detected_issue_type
FROM flagged
