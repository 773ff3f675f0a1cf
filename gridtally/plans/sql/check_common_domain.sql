SELECT price_category_code, connection_count, string_agg(price_year, ',' ORDER BY price_year) AS missing_years
FROM (
    SELECT *
    FROM (SELECT price_category_code, count(*) AS connection_count FROM connections GROUP BY ALL),
        (SELECT DISTINCT price_year FROM price_schedule)
)
ANTI JOIN price_schedule USING (price_category_code, price_year)
GROUP BY ALL
