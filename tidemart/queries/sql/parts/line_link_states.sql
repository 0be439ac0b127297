WITH products AS (SELECT product_id, bool_or(is_current) AS live FROM silver_product GROUP BY ALL),
customers AS (SELECT customer_id, bool_or(is_current) AS live FROM silver_customer GROUP BY ALL)
SELECT f.*,
       CASE p.live WHEN true THEN 'current' WHEN false THEN 'closed' ELSE 'unknown' END
           AS product_state,
       CASE c.live WHEN true THEN 'current' WHEN false THEN 'closed' ELSE 'unknown' END
           AS customer_state,
       year(order_date) BETWEEN 2021 AND 2024 AS in_calendar
FROM silver_fact f LEFT JOIN products p USING (product_id) LEFT JOIN customers c USING (customer_id)
