WITH daily AS (
    SELECT order_date, state_province_name, sum(line_total) AS sales
    FROM {{star_lines}}
    GROUP BY ALL
)
SELECT calendar_date, g.state_province_name, count(sales)::INT AS days_with_sales,
       sum(sales)::DOUBLE / count(sales) AS moving_average
FROM {{calendar_days}}
CROSS JOIN (SELECT DISTINCT state_province_name FROM daily) g
LEFT JOIN daily d ON d.state_province_name IS NOT DISTINCT FROM g.state_province_name
                 AND order_date BETWEEN calendar_date - 29 AND calendar_date
GROUP BY ALL
