SELECT customer_id, person_id, store_id, territory_id, account_number, customer_type,
       strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
       strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, is_current, hex(load_lsn) AS load_lsn
FROM {{merged_customers}}
