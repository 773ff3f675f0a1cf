SELECT
    consumption_id, retailer_id, validation_status,
    count(*) OVER stratum AS stratum_size,
    ceil(count(*) OVER stratum * if(validation_status = 'REVIEW', 0.10, 0.01))::BIGINT AS sample_size
FROM reconcile_billing
ANTI JOIN audited_bills USING (consumption_id)
WINDOW stratum AS (PARTITION BY retailer_id, validation_status)
QUALIFY row_number() OVER (stratum ORDER BY sha256(consumption_id)) <= sample_size
