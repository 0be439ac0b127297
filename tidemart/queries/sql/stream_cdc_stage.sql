SELECT feed, row_key, hex(start_lsn) AS start_lsn, seqval, ingest_date, operation_type, row_hash
FROM {{labelled_changes}}
WHERE cdc_op IN (1, 2, 4)
