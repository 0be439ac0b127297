WITH headers AS (
    SELECT * FROM {{valid_headers}}
    QUALIFY row_number() OVER (
        PARTITION BY sales_order_id
        ORDER BY start_lsn DESC, seqval DESC, cdc_op DESC, ingest_date DESC) = 1
)
SELECT * EXCLUDE (batch_id), false AS is_added FROM silver_fact
UNION ALL
SELECT sales_order_detail_id, d.sales_order_id, customer_id, product_id, order_date, ship_date,
       due_date, order_qty, unit_price, unit_price_discount, line_total, territory_id,
       d.start_lsn, TIMESTAMP '2024-12-03', true
FROM {{last_valid_details}} d JOIN headers h ON h.sales_order_id = d.sales_order_id
WHERE d.cdc_op = 2
  AND sales_order_detail_id NOT IN (SELECT sales_order_detail_id FROM silver_fact)
