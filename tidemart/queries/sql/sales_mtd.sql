WITH daily AS (
    SELECT order_date, category_name, sum(line_total) AS sales FROM {{star_lines}} GROUP BY ALL
)
SELECT calendar_date, g.category_name,
       sum(sales) FILTER (order_date = calendar_date) AS day_sales, sum(sales) AS sales_mtd
FROM {{calendar_days}}
CROSS JOIN (SELECT DISTINCT category_name FROM daily) g
LEFT JOIN daily d ON d.category_name IS NOT DISTINCT FROM g.category_name
                 AND last_day(order_date) = last_day(calendar_date) AND order_date <= calendar_date
GROUP BY ALL
