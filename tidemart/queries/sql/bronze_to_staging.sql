SELECT feed, row_key, hex(start_lsn) AS start_lsn, seqval, operation_type, row_hash,
       TIMESTAMP '2024-12-03' AS processing_date
FROM {{labelled_changes}}
WHERE feed IN ('product_cdc', 'customer_cdc') AND cdc_op IN (2, 4)
   OR feed = 'order_detail_cdc' AND cdc_op = 2
