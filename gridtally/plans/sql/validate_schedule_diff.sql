WITH items AS (
    SELECT
        draft_id,
        count(*) AS row_count,
        count(DISTINCT price_year) AS years,
        count(DISTINCT price_year) FILTER (delivery_price IS NOT NULL) AS priced_years
    FROM price_drafts
    WHERE price_year IN (2025, 2026)
    GROUP BY draft_id, connection_group, control_type, price_category_code, component_name, component_code, unit
),
anchored AS (
    SELECT draft_id
    FROM price_drafts d JOIN price_schedule p USING (price_year, component_code)
    WHERE price_year = 2026 AND component_code = 'LUN-DAY'
    GROUP BY draft_id
    HAVING count(*) = 1 AND max(abs(d.delivery_price - p.delivery_price)) <= 0.00001
),
counts AS (
    SELECT
        draft_id,
        abs(count(years) - 24) AS row_count,
        count(*) FILTER (items.row_count > years) AS one_to_one,
        count(*) FILTER (years = 1) AS same_components,
        count(*) FILTER (priced_years < 2) AS prices_present,
        any_value(boundary_failures) AS boundaries,
        (draft_id NOT IN (SELECT draft_id FROM anchored))::BIGINT AS anchor
    FROM (
        SELECT draft_id, count(*) FILTER (test_status = 'FAIL') AS boundary_failures
        FROM version_boundary_check GROUP BY ALL
    )
    LEFT JOIN items USING (draft_id)
    GROUP BY draft_id
)
SELECT *, if(failure_count = 0, 'PASS', 'FAIL') AS test_status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE draft_id) INTO NAME check_name VALUE failure_count)
