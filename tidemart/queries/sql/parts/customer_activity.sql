SELECT customer_id, (DATE '2024-12-03' - max(order_date))::INT AS recency_days,
       count(DISTINCT sales_order_id) AS order_count, sum(line_total) AS total_sales
FROM {{star_lines}}
GROUP BY ALL
