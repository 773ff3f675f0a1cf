SELECT * EXCLUDE (level, billing_month, price_year, retailer_id) FROM prepare_reporting_outputs WHERE level = 'category'
