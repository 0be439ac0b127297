SELECT * EXCLUDE (seqval, cdc_op, ingest_date) REPLACE (hex(start_lsn) AS start_lsn)
FROM {{last_header_changes}}
WHERE cdc_op != 1
