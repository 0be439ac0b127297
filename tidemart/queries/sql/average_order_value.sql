WITH order_totals AS (
    SELECT order_year, category_name, sales_order_id, sum(line_total) AS total
    FROM {{star_lines}}
    GROUP BY ALL
)
SELECT order_year, category_name, count(*) AS order_count,
       sum(total)::DOUBLE / count(*) AS average_order_value
FROM order_totals
GROUP BY ALL
