SELECT product_id, total_sales, row_number() OVER best_first AS sales_position,
       sum(total_sales) OVER best_first AS cumulative_sales,
       (sum(total_sales) OVER best_first)::DOUBLE / nullif(sum(total_sales) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM {{product_sales}}
WHERE total_sales IS NOT NULL
WINDOW best_first AS (ORDER BY total_sales DESC, product_id)
