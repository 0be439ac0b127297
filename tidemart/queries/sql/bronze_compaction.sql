SELECT sales_order_id, hex(h.start_lsn) AS start_lsn, seqval, cdc_op, ingest_date, revision_number,
       order_date, customer_id, total_due, count(*) OVER change AS copies
FROM order_header_cdc h
WINDOW change AS (PARTITION BY sales_order_id, h.start_lsn, seqval, cdc_op)
QUALIFY row_number() OVER (change ORDER BY ingest_date) = 1
