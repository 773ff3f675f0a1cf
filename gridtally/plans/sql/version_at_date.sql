WITH days AS (
    SELECT billing_period_start AS billing_date, count(*) AS bill_count
    FROM current_usage WHERE billing_period_start IS NOT NULL GROUP BY ALL
),
tried AS (
    SELECT *, if(billing_date BETWEEN effective_from AND coalesce(effective_to, billing_date), price_year, NULL) AS hit
    FROM price_drafts, days
)
SELECT
    draft_id, billing_date, count(DISTINCT hit) AS match_count,
    if(count(DISTINCT hit) = 1, min(hit), NULL) AS price_year, bill_count
FROM tried
GROUP BY draft_id, billing_date, bill_count
