WITH cells AS (
    SELECT 'product_cdc' AS feed, product_id AS row_key, start_lsn, seqval, cdc_op, ingest_date,
           unnest(['product_name', 'product_number', 'color', 'standard_cost', 'list_price',
                   'sell_start_date']) AS column_name,
           unnest([product_name, product_number, color, standard_cost::TEXT, list_price::TEXT,
                   sell_start_date::TEXT]) AS content
    FROM product_cdc
    UNION ALL
    SELECT 'customer_cdc', customer_id, start_lsn, seqval, cdc_op, ingest_date,
           unnest(['account_number', 'customer_type']), unnest([account_number, customer_type])
    FROM customer_cdc
    UNION ALL
    SELECT 'order_header_cdc', sales_order_id, start_lsn, seqval, cdc_op, ingest_date,
           unnest(['order_date', 'due_date', 'customer_id']),
           unnest([order_date::TEXT, due_date::TEXT, customer_id::TEXT])
    FROM order_header_cdc
    UNION ALL
    SELECT 'order_detail_cdc', sales_order_detail_id, start_lsn, seqval, cdc_op, ingest_date,
           unnest(['sales_order_id', 'order_qty', 'product_id', 'unit_price',
                   'unit_price_discount', 'line_total']),
           unnest([sales_order_id::TEXT, order_qty::TEXT, product_id::TEXT, unit_price::TEXT,
                   unit_price_discount::TEXT, line_total::TEXT])
    FROM order_detail_cdc
), widths (column_name, width) AS (
    VALUES ('product_name', 50), ('product_number', 25), ('color', 15), ('account_number', 10),
           ('customer_type', 1)
)
SELECT feed, row_key, hex(start_lsn) AS start_lsn, seqval, cdc_op, ingest_date, column_name,
       if(content IS NULL, 'missing', 'too_long') AS fault, left(content, width) AS cut_value
FROM cells LEFT JOIN widths USING (column_name)
WHERE cdc_op IN (2, 4) AND (content IS NULL AND column_name != 'color' OR length(content) > width)
UNION
SELECT feed, row_key, hex(start_lsn), seqval, cdc_op, ingest_date, 'cdc_op', 'unknown_op', NULL
FROM {{all_changes}}
WHERE cdc_op NOT BETWEEN 1 AND 4
