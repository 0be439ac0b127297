WITH marks AS (
    SELECT 'product_cdc' AS feed, max(load_lsn) AS mark FROM silver_product
    UNION ALL SELECT 'customer_cdc', max(load_lsn) FROM silver_customer
    UNION ALL SELECT 'order_header_cdc', max(load_lsn) FROM silver_fact
    UNION ALL SELECT 'order_detail_cdc', max(load_lsn) FROM silver_fact
)
SELECT feed, row_key, hex(c.start_lsn) AS start_lsn, seqval, cdc_op, operation_type,
       dense_rank() OVER (PARTITION BY feed ORDER BY c.start_lsn) AS lsn_position
FROM {{labelled_changes}} c JOIN marks USING (feed)
WHERE c.start_lsn > coalesce(mark, unhex(repeat('00', 10)))
