WITH lines AS (
    SELECT
        billing_month,
        [count(DISTINCT consumption_id), count(*), count(*) FILTER (component_name = 'Fixed Daily Charge'),
            sum(system_charge_unrounded)] AS found
    FROM billed_lines GROUP BY billing_month
),
stated AS (
    SELECT billing_month, [count(*), sum(system_line_count)::BIGINT, count(*), sum(system_billed_amount_unrounded)] AS claimed
    FROM statements GROUP BY billing_month
)
SELECT
    billing_month,
    ['bills', 'lines', 'fixed_lines', 'amount'][place] AS measure,
    coalesce(found[place], 0)::DECIMAL(23, 8) AS observed,
    coalesce(claimed[place], 0)::DECIMAL(23, 8) AS control,
    (observed - control)::DECIMAL(23, 8) AS difference,
    if(observed = control, 'PASS', 'FAIL') AS test_status
FROM (SELECT *, unnest([1, 2, 3, 4]) AS place FROM lines FULL JOIN stated USING (billing_month))
