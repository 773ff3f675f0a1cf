-- Every version of every bill's usage once, with its band sum and the length of its period.
SELECT DISTINCT
    *,
    weekend_kwh + peak_kwh + shoulder_kwh + off_peak_kwh + super_off_peak_kwh AS band_sum,
    least(weekend_kwh, peak_kwh, shoulder_kwh, off_peak_kwh, super_off_peak_kwh) AS lowest_band,
    (billing_period_end - billing_period_start + 1)::INTEGER AS calculated_days
FROM monthly_consumption
