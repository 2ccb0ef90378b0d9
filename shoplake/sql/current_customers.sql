-- Latest delivered row per customer id (latest delivery, then largest row number).
SELECT customer_id, region, segment, delivery_date
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY delivery_date DESC, row_no DESC) AS rn
      FROM customer_master)
WHERE rn = 1
