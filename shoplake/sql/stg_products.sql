-- Staged products: trimmed category, unit cost as a plain decimal or null.
SELECT product_id, trim(category, ' ') AS category, CASE WHEN regexp_matches(trim(unit_cost, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(trim(unit_cost, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS unit_cost FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY delivery_date DESC, row_no DESC) AS rn FROM product_master) WHERE rn = 1)
