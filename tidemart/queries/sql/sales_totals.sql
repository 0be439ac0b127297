SELECT (3 - bit_count(grouping(order_year, category_name, subcategory_name)))::INT AS group_level,
       order_year, category_name, subcategory_name, sum(line_total) AS total_sales,
       sum(order_qty)::BIGINT AS total_quantity
FROM {{star_lines}}
GROUP BY ROLLUP (order_year, category_name, subcategory_name)
HAVING count(*) > 0
