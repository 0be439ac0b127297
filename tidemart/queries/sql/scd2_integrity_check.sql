WITH versions AS (
    SELECT 'product' AS dimension, product_id AS row_key, valid_from, valid_to, is_current, load_lsn
    FROM silver_product
    UNION ALL
    SELECT 'customer', customer_id, valid_from, valid_to, is_current, load_lsn FROM silver_customer
), linked AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY dimension, row_key ORDER BY valid_from, load_lsn)
              AS next_from
    FROM versions
), checked AS (
    SELECT *, unnest(['gap', 'overlap', 'empty', 'stale_current', 'flag']) AS fault,
           unnest([valid_to < next_from, valid_to > next_from, valid_to <= valid_from,
                   is_current AND next_from IS NOT NULL,
                   is_current != (valid_to = TIMESTAMP '9999-12-31')]) AS applies
    FROM linked
)
SELECT dimension, row_key, strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
       hex(load_lsn) AS load_lsn, fault, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
FROM checked
WHERE applies
