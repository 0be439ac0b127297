WITH individual AS (SELECT * FROM {{star_lines}} WHERE customer_type = 'I'),
priced AS (SELECT * FROM individual WHERE list_price >= 20),
cells AS (
    SELECT month_start, category_name, sum(line_total) AS total_sales,
           sum(order_qty)::BIGINT AS total_quantity,
           count(DISTINCT customer_id) AS unique_customers,
           sum(line_total)::DOUBLE / count(DISTINCT sales_order_id) AS average_order_value
    FROM priced
    GROUP BY ALL
)
SELECT c.*,
       (SELECT sum(total_sales) FROM cells y
        WHERE y.category_name IS NOT DISTINCT FROM c.category_name
          AND year(y.month_start) = 2024 AND y.month_start <= c.month_start) AS sales_ytd,
       (c.total_sales - p.total_sales)::DOUBLE / nullif(p.total_sales, 0)::DOUBLE AS yoy_growth,
       c.total_sales::DOUBLE / (SELECT nullif(sum(line_total), 0)::DOUBLE FROM individual i
                                WHERE i.month_start = c.month_start) AS product_contribution,
       'Sales Report: 2024-04-01 to 2024-09-30' AS report_title
FROM cells c
LEFT JOIN cells p ON p.category_name IS NOT DISTINCT FROM c.category_name
                 AND p.month_start = c.month_start - INTERVAL 1 YEAR
WHERE c.month_start BETWEEN DATE '2024-04-01' AND DATE '2024-09-30'
