-- Sales fact: staged orders left-joined to staged dimensions.
WITH stg_customers AS (SELECT customer_id, trim(region, ' ') AS region, trim(segment, ' ') AS customer_segment FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY delivery_date DESC, row_no DESC) AS rn FROM customer_master) WHERE rn = 1)),
stg_products AS (SELECT product_id, trim(category, ' ') AS category, CASE WHEN regexp_matches(trim(unit_cost, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(trim(unit_cost, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS unit_cost FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY delivery_date DESC, row_no DESC) AS rn FROM product_master) WHERE rn = 1)),
stg_orders AS (SELECT order_id, event_id, customer_id, product_id, CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR regexp_matches(order_date, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN try_cast(replace(order_date, '/', '-') AS DATE) END AS order_date, lower(trim(status, ' ')) AS order_status, CASE WHEN regexp_matches(trim(revenue, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(trim(revenue, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS revenue, CASE WHEN regexp_matches(trim(quantity, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(trim(quantity, ' ') AS DECIMAL(38,10)), 0) AS INTEGER) END AS quantity FROM order_export),
fct_sales AS (SELECT o.order_id, o.event_id, o.order_date, o.order_status, o.customer_id, c.region, c.customer_segment, o.product_id, p.category, o.quantity, o.revenue, p.unit_cost, CAST(round(o.quantity * p.unit_cost, 2) AS DECIMAL(18,2)) AS total_cost, CAST(round(o.revenue - o.quantity * p.unit_cost, 2) AS DECIMAL(18,2)) AS estimated_profit FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id LEFT JOIN stg_products p ON o.product_id = p.product_id)
SELECT * FROM fct_sales
