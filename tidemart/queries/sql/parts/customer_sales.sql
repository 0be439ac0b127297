SELECT customer_id, sum(line_total) AS total_sales
FROM {{current_customers}} LEFT JOIN {{star_lines}} USING (customer_id)
GROUP BY ALL
