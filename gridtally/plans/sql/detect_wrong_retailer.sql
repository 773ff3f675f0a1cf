SELECT
    consumption_id, u.icp_id, u.billing_month, c.retailer_id, s.retailer_id AS billed_retailer_id,
    system_billed_amount
FROM current_usage u JOIN connections c USING (icp_id) JOIN statements s USING (consumption_id)
WHERE s.retailer_id IS DISTINCT FROM c.retailer_id
