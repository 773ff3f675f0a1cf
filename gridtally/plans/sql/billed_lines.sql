-- The billed lines without redelivered copies, and what their own quantity and rate come to.
SELECT DISTINCT *, (system_quantity::DECIMAL(20, 3) * system_delivery_price)::DECIMAL(23, 8) AS recalculated_charge
FROM system_billing_detail
