WITH winners AS (
    SELECT * FROM icp_corrections
    QUALIFY row_number() OVER (PARTITION BY icp_id ORDER BY changed_at DESC, correction_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_correction_id FROM connections ANTI JOIN winners USING (icp_id)
UNION ALL
SELECT * EXCLUDE (correction_id, is_delete, changed_at, received_at), correction_id FROM winners WHERE NOT is_delete
