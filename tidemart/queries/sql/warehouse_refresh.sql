SELECT order_year, category_name, country_region_name, territory_name, count(*) AS line_count,
       sum(order_qty)::BIGINT AS total_quantity, sum(line_total) AS total_sales,
       count(DISTINCT customer_id) AS unique_customers
FROM {{refreshed_star_lines}}
GROUP BY ALL
