SELECT state_province_name, sum(total_sales) AS total_sales
FROM {{customer_sales}} LEFT JOIN {{main_addresses}} USING (customer_id)
GROUP BY ALL
