-- The bills that a control run holds back.
SELECT consumption_id FROM quarantine_usage
UNION SELECT consumption_id FROM check_rollup
UNION SELECT consumption_id FROM reconcile_billing WHERE billing_variance_unrounded IS NULL
