WITH products AS (
    SELECT * FROM {{merged_products}} WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, load_lsn DESC) = 1
), customers AS (
    SELECT * FROM {{merged_customers}} WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, load_lsn DESC) = 1
), later AS (
    SELECT 'gold_dim_product' AS table_name, product_id AS natural_id, is_added AS is_changed,
           list_price, category_name
    FROM products LEFT JOIN product_subcategory USING (product_subcategory_id)
    UNION ALL BY NAME
    SELECT 'gold_dim_customer' AS table_name, customer_id AS natural_id, is_added AS is_changed,
           territory_name
    FROM customers LEFT JOIN sales_territory USING (territory_id)
    UNION ALL BY NAME
    SELECT 'gold_fact_sales' AS table_name, sales_order_detail_id AS natural_id,
           is_corrected AS is_changed, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
           order_qty::INT AS order_qty, line_total
    FROM {{refreshed_star_lines}}
), earlier AS (
    SELECT 'gold_dim_product' AS table_name, product_id AS natural_id FROM {{current_products}}
    UNION ALL SELECT 'gold_dim_customer', customer_id FROM {{current_customers}}
    UNION ALL SELECT 'gold_fact_sales', sales_order_detail_id FROM {{star_lines}}
)
SELECT table_name, natural_id,
       CASE WHEN earlier.natural_id IS NULL THEN 'inserted'
            WHEN later.natural_id IS NULL THEN 'deleted'
            WHEN is_changed THEN 'updated' ELSE 'unchanged' END AS action,
       list_price, category_name, territory_name, order_date_key, order_qty, line_total
FROM earlier FULL JOIN later USING (table_name, natural_id)
