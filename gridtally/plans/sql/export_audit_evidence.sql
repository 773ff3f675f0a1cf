SELECT
    consumption_id, nullif(billing_month, '') AS billing_month, system_billed_amount_unrounded,
    audited_exception_type, audited_financial_impact, nullif(auditor_note, '') AS auditor_note, audited_at
FROM audited_bills
LEFT JOIN statements USING (consumption_id)
