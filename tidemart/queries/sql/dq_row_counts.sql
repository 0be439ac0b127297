WITH counts AS (
    SELECT 'silver_product' AS table_name, count(DISTINCT product_id) AS expected_rows,
           count(*) AS actual_rows
    FROM silver_product
    UNION ALL SELECT 'silver_customer', count(DISTINCT customer_id), count(*) FROM silver_customer
    UNION ALL SELECT 'silver_fact', count(DISTINCT sales_order_detail_id), count(*) FROM silver_fact
    UNION ALL SELECT 'gold_dim_product', count(DISTINCT product_id),
                     (SELECT count(*) FROM {{current_products}})
              FROM silver_product
    UNION ALL SELECT 'gold_dim_customer', count(DISTINCT customer_id),
                     (SELECT count(*) FROM {{current_customers}})
              FROM silver_customer
    UNION ALL SELECT 'gold_fact_sales', count(DISTINCT sales_order_detail_id),
                     (SELECT count(*) FROM {{star_lines}})
              FROM silver_fact
)
SELECT *, actual_rows - expected_rows AS difference FROM counts
