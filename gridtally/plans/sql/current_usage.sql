-- The most recently received version of each bill's usage.
SELECT * FROM usage_versions
QUALIFY received_at = max(received_at) OVER (PARTITION BY consumption_id)
