SELECT *, 'left_only' AS side
FROM (SELECT consumption_id FROM monthly_consumption EXCEPT SELECT consumption_id FROM system_billing_detail)
UNION ALL
SELECT *, 'right_only'
FROM (SELECT consumption_id FROM system_billing_detail EXCEPT SELECT consumption_id FROM monthly_consumption)
