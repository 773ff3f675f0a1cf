-- The statements without copies.
SELECT DISTINCT * FROM system_billing
