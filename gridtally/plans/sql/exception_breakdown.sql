SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(retailer_id) = 0, 'retailer_id', NULL),
        if(grouping(billing_month) = 0, 'billing_month', NULL),
        if(grouping(price_category_code) = 0, 'price_category_code', NULL),
        if(grouping(detected_issue_type) = 0, 'detected_issue_type', NULL),
        if(grouping(priority) = 0, 'priority', NULL),
        if(grouping(icp_id) = 0, 'icp_id', NULL)
    ), ''), 'all') AS grouped_by,
    retailer_id, billing_month, price_category_code, detected_issue_type, priority, icp_id,
    count(*) AS exception_count,
    sum(greatest(billing_variance, 0))::DECIMAL(18, 2) AS overbilled_amount,
    sum(greatest(-billing_variance, 0))::DECIMAL(18, 2) AS underbilled_amount
FROM exception_log
GROUP BY GROUPING SETS (CUBE (retailer_id, billing_month, price_category_code, detected_issue_type, priority), (icp_id))
HAVING count(*) > 0
