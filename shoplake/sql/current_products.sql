-- Latest delivered row per product id (latest delivery, then largest row number).
SELECT product_id, category, unit_cost, delivery_date
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY delivery_date DESC, row_no DESC) AS rn
      FROM product_master)
WHERE rn = 1
