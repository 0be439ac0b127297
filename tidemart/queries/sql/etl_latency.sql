WITH loads AS (
    SELECT 'silver_product' AS table_name, 'product_cdc' AS feed, max(load_ts) AS last_load,
           max(load_lsn) AS mark
    FROM silver_product
    UNION ALL
    SELECT 'silver_customer', 'customer_cdc', max(load_ts), max(load_lsn) FROM silver_customer
    UNION ALL
    SELECT 'silver_fact', 'order_detail_cdc', max(load_ts), max(load_lsn) FROM silver_fact
)
SELECT table_name, last_load,
       (epoch_us(TIMESTAMP '2024-12-03') - epoch_us(last_load)) // 60000000 AS latency_minutes,
       (SELECT count(DISTINCT (row_key, start_lsn, seqval, cdc_op)) FROM {{all_changes}} c
        WHERE c.feed = loads.feed AND cdc_op IN (1, 2, 4) AND coalesce(start_lsn > mark, true))
           AS pending_changes
FROM loads
