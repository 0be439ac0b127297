SELECT * FROM order_header_cdc
WHERE cdc_op IN (1, 2, 4)
QUALIFY row_number() OVER (
    PARTITION BY sales_order_id
    ORDER BY start_lsn DESC, seqval DESC, cdc_op DESC, ingest_date DESC) = 1
