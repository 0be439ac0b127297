SELECT feed,
       if(start_lsn <= (SELECT max(start_lsn) FROM {{all_changes}}
                        WHERE ingest_date <= DATE '2024-11-30'), 1, 2) AS run_number,
       row_key, hex(start_lsn) AS start_lsn, seqval, cdc_op
FROM {{all_changes}}
WHERE cdc_op IN (1, 2, 4)
