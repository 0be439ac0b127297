SELECT *, bool_or(cdc_op = 2) OVER (PARTITION BY product_id) AS has_insert
FROM {{valid_product_changes}}
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY start_lsn DESC, seqval DESC, cdc_op DESC, ingest_date DESC) = 1
