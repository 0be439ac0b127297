SELECT * EXCLUDE (ingest_date) REPLACE (hex(start_lsn) AS start_lsn),
       strftime(ingest_date, '%Y/%m/%d') AS source_folder, TIMESTAMP '2024-12-03' AS processing_date
FROM order_detail_cdc
WHERE ingest_date IN (DATE '2024-11-30', DATE '2024-12-02', DATE '2024-12-03')
