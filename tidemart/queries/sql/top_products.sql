WITH names AS (
    SELECT product_name, sum(total_sales) AS total_sales FROM {{product_sales}} GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY coalesce(total_sales, 0) DESC) AS sales_rank
FROM names
QUALIFY sales_rank <= 10
