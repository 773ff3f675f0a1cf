SELECT
    grouping(detected_issue_type) = 1 AS is_total,
    detected_issue_type,
    count(*) AS bill_count,
    coalesce(sum(billing_variance), 0)::DECIMAL(18, 2) AS net_variance,
    coalesce(sum(absolute_variance), 0)::DECIMAL(18, 2) AS absolute_impact
FROM reconcile_billing
WHERE validation_status = 'REVIEW'
GROUP BY ROLLUP (detected_issue_type)
