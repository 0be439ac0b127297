WITH no_products AS (FROM silver_product LIMIT 0),
     no_customers AS (FROM silver_customer LIMIT 0),
     no_lines AS (FROM silver_fact LIMIT 0)
SELECT table_name, 1::BIGINT AS batch_id, row_count, total_sales FROM (
    WITH silver_product AS (FROM no_products),
         silver_customer AS (FROM no_customers),
         silver_fact AS (FROM no_lines)
    SELECT 'silver_fact' AS table_name, count(*) AS row_count, sum(line_total) AS total_sales
    FROM {{loaded_fact}}
    UNION ALL SELECT 'gold_fact_sales', count(*), sum(line_total) FROM {{refreshed_star_lines}}
    UNION ALL SELECT 'silver_product', count(*), NULL FROM {{merged_products}}
    UNION ALL SELECT 'gold_dim_product', count(*), NULL FROM {{merged_products}} WHERE is_current
    UNION ALL SELECT 'silver_customer', count(*), NULL FROM {{merged_customers}}
    UNION ALL SELECT 'gold_dim_customer', count(*), NULL FROM {{merged_customers}} WHERE is_current
    UNION ALL SELECT 'gold_dim_territory', count(*), NULL FROM sales_territory
    UNION ALL SELECT 'gold_dim_date', count(*), NULL FROM {{calendar_days}}
)
