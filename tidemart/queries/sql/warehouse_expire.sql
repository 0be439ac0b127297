SELECT table_name, row_count, row_count AS stored_rows, total_sales FROM (
    SELECT 'silver_fact' AS table_name, count(*) AS row_count, sum(line_total) AS total_sales
    FROM {{loaded_fact}}
    UNION ALL SELECT 'gold_fact_sales', count(*), sum(line_total) FROM {{refreshed_star_lines}}
    UNION ALL SELECT 'silver_product', count(*), NULL FROM {{merged_products}}
    UNION ALL SELECT 'gold_dim_product', count(DISTINCT product_id), NULL
              FROM {{merged_products}} WHERE is_current
    UNION ALL SELECT 'silver_customer', count(*), NULL FROM {{merged_customers}}
    UNION ALL SELECT 'gold_dim_customer', count(DISTINCT customer_id), NULL
              FROM {{merged_customers}} WHERE is_current
    UNION ALL SELECT 'gold_dim_territory', count(*), NULL FROM sales_territory
    UNION ALL SELECT 'gold_dim_date', count(*), NULL FROM {{calendar_days}}
    UNION ALL SELECT 'bronze', count(*), NULL FROM {{all_changes}} WHERE cdc_op IN (1, 2, 4)
    UNION ALL SELECT 'staging', 0, NULL
)
