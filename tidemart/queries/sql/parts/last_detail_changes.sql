SELECT * FROM order_detail_cdc
WHERE cdc_op IN (1, 2, 4)
QUALIFY row_number() OVER (
    PARTITION BY sales_order_detail_id
    ORDER BY start_lsn DESC, seqval DESC, cdc_op DESC, ingest_date DESC) = 1
