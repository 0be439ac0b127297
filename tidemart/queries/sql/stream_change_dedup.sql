SELECT DISTINCT * EXCLUDE (ingest_date) REPLACE (hex(start_lsn) AS start_lsn)
FROM order_detail_cdc
WHERE cdc_op IN (1, 2, 4)
