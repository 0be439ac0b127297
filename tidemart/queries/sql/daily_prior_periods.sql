WITH daily AS (SELECT order_date, sum(line_total) AS sales FROM {{star_lines}} GROUP BY ALL)
SELECT calendar_date, c.sales AS day_sales,
       (SELECT sum(sales) FROM daily m
        WHERE last_day(m.order_date) = last_day(calendar_date - INTERVAL 1 MONTH))
           AS previous_month_sales,
       p.sales AS previous_year_sales,
       (coalesce(c.sales, 0) - p.sales)::DOUBLE / nullif(p.sales, 0)::DOUBLE AS yoy_growth
FROM {{calendar_days}}
LEFT JOIN daily c ON c.order_date = calendar_date
LEFT JOIN daily p ON p.order_date = calendar_date - INTERVAL 1 YEAR
