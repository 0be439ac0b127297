SELECT least(greatest(year(order_date) - 2021, 0), 3)::INT AS range_id, count(*) AS line_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT product_id) AS product_count, sum(line_total) AS total_sales
FROM silver_fact
GROUP BY ALL
