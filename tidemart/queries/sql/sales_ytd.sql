SELECT product_id, calendar_date AS month_start,
       sum(line_total) FILTER (l.month_start = calendar_date) AS month_sales,
       sum(line_total) AS sales_ytd
FROM {{calendar_days}}
JOIN {{star_lines}} l ON order_year = year(calendar_date) AND l.month_start <= calendar_date
WHERE day(calendar_date) = 1
GROUP BY product_id, calendar_date
