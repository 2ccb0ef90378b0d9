-- Staged orders: typed date, status, revenue and quantity; nothing dropped.
SELECT order_id, event_id, customer_id, product_id, CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR regexp_matches(order_date, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN try_cast(replace(order_date, '/', '-') AS DATE) END AS order_date, lower(trim(status, ' ')) AS order_status, CASE WHEN regexp_matches(trim(revenue, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(trim(revenue, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS revenue, CASE WHEN regexp_matches(trim(quantity, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(trim(quantity, ' ') AS DECIMAL(38,10)), 0) AS INTEGER) END AS quantity FROM order_export
