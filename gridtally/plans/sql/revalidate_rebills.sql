WITH rebills AS (
    SELECT consumption_id, rebill_no, sum(system_charge_unrounded) AS amount
    FROM (SELECT DISTINCT * FROM rebill_detail)
    GROUP BY consumption_id, rebill_no
    QUALIFY rebill_no = max(rebill_no) OVER (PARTITION BY consumption_id)
)
SELECT
    consumption_id,
    issue_id AS original_issue_id,
    rebill_no,
    billing_variance_unrounded AS variance_before,
    if(rebill_no IS NULL, variance_before, amount - expected_delivery_charge_unrounded)::DECIMAL(23, 8) AS variance_after,
    if(
        abs(variance_after) <= 0.01,
        if(validation_status = 'PASS', 'Confirmed', 'Resolved'),
        if(validation_status = 'PASS', 'New', 'Open - Review Required')
    ) AS issue_status
FROM reconcile_billing
LEFT JOIN rebills USING (consumption_id)
LEFT JOIN (SELECT consumption_id, issue_id FROM exception_log) USING (consumption_id)
WHERE validation_status = 'REVIEW' OR rebill_no IS NOT NULL
