-- Violations of the seven data rules. Q01 to Q06 check the rows as delivered, copies and old versions included.
WITH row_rules AS (
    SELECT
        count_if(least(weekend_kwh, peak_kwh, shoulder_kwh, off_peak_kwh, super_off_peak_kwh) < 0) AS negative,
        count_if(
            abs(weekend_kwh + peak_kwh + shoulder_kwh + off_peak_kwh + super_off_peak_kwh - total_kwh) > :band_tolerance
        ) AS unbalanced
    FROM monthly_consumption
),
-- Counting both tables per connection answers Q01 and Q03 without joining the usage of a bulk supply.
per_connection AS (
    SELECT count_if(is_register) AS register_rows, count_if(NOT is_register) AS usage_rows
    FROM (
        SELECT icp_id, true AS is_register FROM icp_master
        UNION ALL
        SELECT icp_id, false FROM monthly_consumption
    )
    GROUP BY icp_id
),
connection_rules AS (
    SELECT
        count_if(register_rows > 1) AS repeated,
        zeroifnull(sum(usage_rows) FILTER (WHERE register_rows = 0)) AS unregistered
    FROM per_connection
),
findings (test_id, test_name, failure_count) AS (
    SELECT stack(2, 'Q01', 'Repeated connection ids', repeated, 'Q03', 'Usage of unknown connections', unregistered)
    FROM connection_rules
    UNION ALL
    SELECT 'Q02', 'Repeated consumption ids', count_if(versions > 1)
    FROM (SELECT count(*) AS versions FROM monthly_consumption GROUP BY consumption_id)
    UNION ALL
    SELECT 'Q04', 'Connections of unknown retailers', zeroifnull(sum(connections))
    FROM (SELECT retailer_id, count(*) AS connections FROM icp_master GROUP BY retailer_id)
    ANTI JOIN retailer_master USING (retailer_id)
    UNION ALL
    SELECT stack(2, 'Q05', 'Usage with a negative band', negative, 'Q06', 'Bands that miss their total', unbalanced)
    FROM row_rules
    UNION ALL
    SELECT 'Q07', 'Bills without six components', count_if(component_count != 6)
    FROM sql_expected_bills
)
SELECT * FROM findings
