SELECT 'product_cdc' AS feed, product_id AS row_key, start_lsn, seqval, cdc_op, ingest_date,
       sha256(concat_ws('|', product_name, list_price, standard_cost, color)) AS row_hash
FROM product_cdc
UNION ALL
SELECT 'customer_cdc', customer_id, start_lsn, seqval, cdc_op, ingest_date,
       sha256(concat_ws('|', customer_type, territory_id))
FROM customer_cdc
UNION ALL
SELECT 'order_header_cdc', sales_order_id, start_lsn, seqval, cdc_op, ingest_date, NULL
FROM order_header_cdc
UNION ALL
SELECT 'order_detail_cdc', sales_order_detail_id, start_lsn, seqval, cdc_op, ingest_date, NULL
FROM order_detail_cdc
