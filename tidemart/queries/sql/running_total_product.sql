WITH names AS (
    SELECT product_name, sum(total_sales) AS total_sales FROM {{product_sales}} GROUP BY ALL
)
SELECT *, sum(total_sales) OVER (ORDER BY product_name) AS running_total FROM names
