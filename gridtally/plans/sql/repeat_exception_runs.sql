WITH faults AS (
    SELECT
        *,
        12 * year(first_day) + month(first_day)
            - dense_rank() OVER (PARTITION BY icp_id, detected_issue_type ORDER BY first_day) AS run
    FROM reconcile_billing
    JOIN controlled_months USING (billing_month)
    WHERE validation_status = 'REVIEW' AND detected_issue_type != 'NO_ISSUE'
)
SELECT
    icp_id,
    detected_issue_type,
    min(billing_month) AS first_month,
    max(billing_month) AS last_month,
    count(DISTINCT billing_month)::INTEGER AS month_count,
    count(*) AS bill_count,
    coalesce(sum(billing_variance), 0)::DECIMAL(18, 2) AS net_variance
FROM faults
GROUP BY icp_id, detected_issue_type, run
HAVING month_count > 1
