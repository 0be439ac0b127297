WITH lines AS (
    SELECT l.sales_order_detail_id, l.sales_order_id, l.order_date, l.product_id, l.product_name,
           l.customer_id, concat(p.first_name, ' ', p.last_name) AS full_name, l.territory_name,
           l.order_qty::INT AS order_qty, l.line_total
    FROM {{star_lines}} l
    JOIN {{current_customers}} c ON c.customer_id = l.customer_id
    LEFT JOIN person p ON p.business_entity_id = c.person_id
)
SELECT 'month' AS request, * FROM lines WHERE strftime(order_date, '%Y-%m') = '2024-02'
UNION ALL
SELECT 'days', * FROM lines WHERE order_date BETWEEN DATE '2023-12-28' AND DATE '2024-01-03'
UNION ALL
SELECT 'product', * FROM lines
WHERE product_id = (SELECT product_id FROM lines GROUP BY 1 ORDER BY sum(line_total) DESC, 1 LIMIT 1)
