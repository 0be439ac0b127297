WITH last_changes AS (
    SELECT *, bool_or(cdc_op = 2) OVER (PARTITION BY customer_id) AS has_insert
    FROM {{valid_customer_changes}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY start_lsn DESC, seqval DESC, cdc_op DESC, ingest_date DESC) = 1
), effective AS (
    SELECT n.*
    FROM last_changes n LEFT JOIN {{current_customers}} c ON c.customer_id = n.customer_id
    WHERE CASE WHEN n.cdc_op = 1 THEN true
               WHEN c.customer_id IS NULL THEN has_insert
                   AND n.customer_id NOT IN (SELECT customer_id FROM silver_customer)
               ELSE n.customer_type != c.customer_type OR n.account_number != c.account_number
                   OR coalesce(n.territory_id, -1) != coalesce(c.territory_id, -1) END
), marked AS (
    SELECT s.*, CASE WHEN is_current THEN e.cdc_op END AS closed_by
    FROM silver_customer s LEFT JOIN effective e ON e.customer_id = s.customer_id
)
SELECT * REPLACE (if(closed_by IS NULL, valid_to, TIMESTAMP '2024-12-03') AS valid_to,
                  is_current AND closed_by IS NULL AS is_current)
FROM marked
UNION ALL BY NAME
SELECT *, TIMESTAMP '2024-12-03' AS valid_from, TIMESTAMP '9999-12-31' AS valid_to,
       true AS is_current, start_lsn AS load_lsn, true AS is_added
FROM effective WHERE cdc_op != 1
