WITH yearly AS (
    SELECT customer_id, order_year, coalesce(sum(line_total), 0) AS sales,
           CASE WHEN sales >= 10000 THEN 'High Value' WHEN sales >= 5000 THEN 'Medium Value'
                WHEN sales >= 1000 THEN 'Low Value' ELSE 'At Risk' END AS segment
    FROM (SELECT customer_id, unnest([2021, 2022, 2023, 2024]) AS order_year
          FROM {{current_customers}})
    LEFT JOIN {{star_lines}} USING (customer_id, order_year)
    GROUP BY customer_id, order_year
)
SELECT c.order_year, p.segment AS previous_segment, c.segment, count(*) AS customer_count,
       sum(c.sales - p.sales) AS sales_change
FROM yearly c JOIN yearly p ON p.customer_id = c.customer_id AND p.order_year = c.order_year - 1
GROUP BY ALL
