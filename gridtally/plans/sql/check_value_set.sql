WITH found(column_name, column_value, row_count) AS (
    SELECT 'billing_month', billing_month, count(*) FROM monthly_consumption GROUP BY ALL
    UNION ALL SELECT 'component_name', component_name, count(*) FROM system_billing_detail GROUP BY ALL
),
expected(column_name, column_value) AS (
    SELECT 'billing_month', billing_month FROM controlled_months
    UNION ALL SELECT 'component_name', component_name FROM components
)
SELECT column_name, column_value, 'unexpected' AS finding, row_count
FROM found ANTI JOIN expected USING (column_name, column_value)
UNION ALL
SELECT *, 'missing', 0 FROM expected ANTI JOIN found USING (column_name, column_value)
