WITH yearly AS (
    SELECT order_year, category_name, sum(line_total) AS sales FROM {{star_lines}} GROUP BY ALL
)
SELECT y.order_year, g.category_name, c.sales AS total_sales, p.sales AS previous_year_sales,
       (coalesce(c.sales, 0) - p.sales)::DOUBLE / nullif(p.sales, 0)::DOUBLE AS yoy_growth,
       if(yoy_growth > 0, 'Green', 'Red') AS growth_color
FROM (VALUES (2021), (2022), (2023), (2024)) y (order_year)
CROSS JOIN (SELECT DISTINCT category_name FROM yearly) g
LEFT JOIN yearly c ON c.category_name IS NOT DISTINCT FROM g.category_name
                  AND c.order_year = y.order_year
LEFT JOIN yearly p ON p.category_name IS NOT DISTINCT FROM g.category_name
                  AND p.order_year = y.order_year - 1
