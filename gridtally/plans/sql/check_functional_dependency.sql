SELECT
    price_category_code, connection_group, control_type,
    count(*) AS connection_count,
    count(*) OVER (PARTITION BY price_category_code) AS pair_count
FROM connections
WHERE price_category_code IS NOT NULL
GROUP BY price_category_code, connection_group, control_type
QUALIFY pair_count > 1
