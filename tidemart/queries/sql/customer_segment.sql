SELECT customer_id, total_sales,
       CASE WHEN total_sales >= 10000 THEN 'High Value' WHEN total_sales >= 5000 THEN 'Medium Value'
            WHEN total_sales >= 1000 THEN 'Low Value' ELSE 'At Risk' END AS segment
FROM {{customer_sales}}
