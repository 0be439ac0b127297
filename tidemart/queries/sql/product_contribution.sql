SELECT order_year, product_id, product_name, sum(line_total) AS total_sales,
       sum(line_total)::DOUBLE
           / nullif(sum(sum(line_total)) OVER (PARTITION BY order_year), 0)::DOUBLE AS contribution
FROM {{star_lines}}
GROUP BY order_year, product_id, product_name
