WITH active_days AS (
    SELECT icp_id, unnest(generate_series(
        greatest(connection_start_date, DATE '2025-02-01'), least(connection_end_date, DATE '2026-05-31'), INTERVAL 1 DAY
    ))::DATE AS day
    FROM connections
),
covered_days AS (
    SELECT icp_id, unnest(generate_series(billing_period_start, billing_period_end, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT icp_id, billing_period_start, billing_period_end FROM current_usage)
),
uncovered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY icp_id ORDER BY day))::INTEGER AS run
    FROM (SELECT * FROM active_days EXCEPT SELECT * FROM covered_days)
)
SELECT icp_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days
FROM uncovered
GROUP BY icp_id, run
