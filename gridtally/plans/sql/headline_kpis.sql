SELECT * EXCLUDE (level, billing_month, price_year, retailer_id, price_category_code)
FROM prepare_reporting_outputs WHERE level = 'total'
