WITH written AS (
    SELECT 'gold_fact_sales' AS table_name, count(*) AS rows_inserted,
           sum(line_total) AS total_sales
    FROM {{star_lines}}
    UNION ALL SELECT 'gold_dim_product', count(*), NULL FROM {{current_products}}
    UNION ALL SELECT 'gold_dim_customer', count(*), NULL FROM {{current_customers}}
    UNION ALL SELECT 'gold_dim_territory', count(*), NULL FROM sales_territory
    UNION ALL SELECT 'gold_dim_date', count(*), NULL FROM {{calendar_days}}
)
SELECT table_name,
       (SELECT max(batch_id) FROM etl_run_log
        WHERE process_name ILIKE '%silver%' AND audit_status = 'SUCCESS') AS batch_id,
       rows_inserted, total_sales, 'SUCCESS' AS audit_status
FROM written
