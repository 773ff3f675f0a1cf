SELECT * EXCLUDE (level, retailer_id, price_category_code) FROM prepare_reporting_outputs WHERE level = 'month'
