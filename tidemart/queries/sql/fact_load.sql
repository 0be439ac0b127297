SELECT * EXCLUDE (is_added, is_corrected) REPLACE (hex(load_lsn) AS load_lsn)
FROM {{loaded_fact}}
