WITH kept AS (
    SELECT * FROM silver_customer
    WHERE valid_to > valid_from
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY load_lsn DESC) = 1
), cut AS (
    SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from))
              AS new_end
    FROM kept
)
SELECT customer_id, person_id, store_id, territory_id, account_number, customer_type,
       strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
       strftime(new_end, '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
       new_end = TIMESTAMP '9999-12-31' AS is_current, hex(load_lsn) AS load_lsn,
       new_end != cut.valid_to OR cut.is_current != (new_end = TIMESTAMP '9999-12-31') AS repaired
FROM cut
