SELECT country_region_name, state_province_name, sum(line_total) AS total_sales,
       sum(line_total)::DOUBLE
           / nullif(sum(sum(line_total)) OVER (PARTITION BY country_region_name), 0)::DOUBLE
           AS contribution
FROM {{star_lines}}
GROUP BY country_region_name, state_province_name
