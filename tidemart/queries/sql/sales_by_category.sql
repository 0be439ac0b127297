SELECT category_name, sum(total_sales) AS total_sales
FROM {{product_sales}} LEFT JOIN product_subcategory USING (product_subcategory_id)
GROUP BY ALL
