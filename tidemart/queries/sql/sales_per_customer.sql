SELECT month_start, territory_name, sum(line_total) AS total_sales,
       count(DISTINCT customer_id) AS unique_customers,
       sum(line_total)::DOUBLE / count(DISTINCT customer_id) AS sales_per_customer
FROM {{star_lines}}
GROUP BY ALL
