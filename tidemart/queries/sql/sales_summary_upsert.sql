SELECT date_trunc('month', order_date)::DATE AS month_start, product_id, count(*) AS line_count,
       sum(order_qty)::BIGINT AS total_quantity, sum(line_total) AS total_sales,
       bool_or(is_added OR is_corrected) AS touched
FROM {{loaded_fact}}
GROUP BY ALL
