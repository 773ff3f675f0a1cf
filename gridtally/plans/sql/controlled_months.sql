-- The sixteen billing months under control.
SELECT strftime(first_day, '%Y-%m') AS billing_month, first_day::DATE AS first_day
FROM generate_series(DATE '2025-02-01', DATE '2026-05-01', INTERVAL 1 MONTH) AS months(first_day)
