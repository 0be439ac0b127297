WITH monthly AS (
    SELECT month_start, territory_name, sum(line_total) AS sales FROM {{star_lines}} GROUP BY ALL
)
SELECT calendar_date AS month_start, g.territory_name, c.sales AS total_sales,
       p.sales AS previous_month_sales,
       (coalesce(c.sales, 0) - p.sales)::DOUBLE / nullif(p.sales, 0)::DOUBLE AS mom_growth
FROM {{calendar_days}}
CROSS JOIN (SELECT DISTINCT territory_name FROM monthly) g
LEFT JOIN monthly c ON c.territory_name IS NOT DISTINCT FROM g.territory_name
                   AND c.month_start = calendar_date
LEFT JOIN monthly p ON p.territory_name IS NOT DISTINCT FROM g.territory_name
                   AND p.month_start = calendar_date - INTERVAL 1 MONTH
WHERE day(calendar_date) = 1
