WITH periods AS (
    SELECT icp_id, billing_period_start, billing_period_end, count(*) AS bills FROM current_usage GROUP BY ALL
),
days AS (
    SELECT icp_id, day, sum(bills)::BIGINT AS period_count
    FROM (
        SELECT *, unnest(generate_series(billing_period_start, billing_period_end, INTERVAL 1 DAY))::DATE AS day
        FROM periods
    )
    WHERE day BETWEEN DATE '2025-02-01' AND DATE '2026-05-31'
    GROUP BY ALL
    HAVING period_count > 1
)
SELECT icp_id, min(day) AS overlap_start, max(day) AS overlap_end, count(*)::INTEGER AS overlap_days, period_count
FROM (SELECT *, day - (row_number() OVER (PARTITION BY icp_id, period_count ORDER BY day))::INTEGER AS run FROM days)
GROUP BY icp_id, period_count, run
