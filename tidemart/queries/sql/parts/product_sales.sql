SELECT p.product_id, p.product_name, p.product_subcategory_id, sum(line_total) AS total_sales
FROM {{current_products}} p LEFT JOIN {{star_lines}} l ON l.product_id = p.product_id
GROUP BY ALL
