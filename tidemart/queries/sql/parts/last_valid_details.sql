SELECT * FROM {{valid_details}}
QUALIFY row_number() OVER (
    PARTITION BY sales_order_detail_id, cdc_op
    ORDER BY start_lsn DESC, seqval DESC, cdc_op DESC, ingest_date DESC) = 1
