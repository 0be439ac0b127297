WITH decided AS (
    SELECT n.*,
           CASE WHEN n.cdc_op = 1 THEN 'deleted'
                WHEN c.product_id IS NULL AND NOT has_insert THEN NULL
                WHEN n.product_id NOT IN (SELECT product_id FROM silver_product) THEN 'created'
                WHEN c.product_id IS NULL THEN 'reopened'
                WHEN rtrim(lower(n.product_name), ' ') != rtrim(lower(c.product_name), ' ')
                  OR rtrim(lower(coalesce(n.color, '')), ' ')
                     != rtrim(lower(coalesce(c.color, '')), ' ')
                  OR n.list_price != c.list_price OR n.standard_cost != c.standard_cost
                  OR coalesce(n.product_subcategory_id, -1)
                     != coalesce(c.product_subcategory_id, -1) THEN 'changed' END AS merge_action
    FROM {{last_valid_product_changes}} n
    LEFT JOIN {{current_products}} c ON c.product_id = n.product_id
)
SELECT s.product_id, s.product_name, s.color, s.list_price,
       strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
       '2024-12-03 00:00:00.000000' AS valid_to, false AS is_current, hex(load_lsn) AS load_lsn,
       if(d.merge_action = 'deleted', 'deleted', 'superseded') AS merge_action
FROM silver_product s JOIN decided d ON d.product_id = s.product_id
WHERE s.is_current AND d.merge_action IN ('deleted', 'changed')
UNION ALL
SELECT product_id, product_name, color, list_price, '2024-12-03 00:00:00.000000',
       '9999-12-31 00:00:00.000000', true, hex(start_lsn), merge_action
FROM decided
WHERE merge_action != 'deleted'
