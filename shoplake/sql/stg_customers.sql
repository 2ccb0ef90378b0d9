-- Staged customers: trimmed region and segment.
SELECT customer_id, trim(region, ' ') AS region, trim(segment, ' ') AS customer_segment FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY delivery_date DESC, row_no DESC) AS rn FROM customer_master) WHERE rn = 1)
