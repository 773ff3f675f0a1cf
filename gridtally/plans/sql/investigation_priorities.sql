WITH exposures AS (
    SELECT
        retailer_id, detected_issue_type, retailer_name,
        count(*) AS exception_count,
        coalesce(sum(absolute_variance), 0)::DECIMAL(18, 2) AS exposure
    FROM reconcile_billing
    LEFT JOIN retailer_master USING (retailer_id)
    WHERE validation_status = 'REVIEW'
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER ranking AS priority_rank,
        sum(exposure) OVER ranking AS so_far,
        sum(exposure) OVER () AS overall
    FROM exposures
    WINDOW ranking AS (ORDER BY exposure DESC, retailer_id NULLS LAST, detected_issue_type NULLS LAST)
)
SELECT
    * EXCLUDE (so_far, overall),
    round_even((100 * exposure / nullif(overall, 0))::DECIMAL(30, 10), 2)::DECIMAL(18, 2) AS share_pct,
    round_even((100 * so_far / nullif(overall, 0))::DECIMAL(30, 10), 2)::DECIMAL(18, 2) AS cumulative_share_pct
FROM ranked
