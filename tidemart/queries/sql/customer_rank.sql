SELECT *, dense_rank() OVER (ORDER BY coalesce(total_sales, 0) DESC) AS sales_rank
FROM {{customer_sales}}
