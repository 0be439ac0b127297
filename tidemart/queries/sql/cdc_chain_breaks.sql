WITH images AS (
    SELECT 'product_cdc' AS feed, product_id AS row_key, start_lsn, seqval, cdc_op, ingest_date,
           [product_name, product_number, color, standard_cost::TEXT, list_price::TEXT,
            product_subcategory_id::TEXT, product_model_id::TEXT, sell_start_date::TEXT,
            sell_end_date::TEXT, discontinued_date::TEXT] AS image
    FROM product_cdc
    UNION ALL
    SELECT 'customer_cdc', customer_id, start_lsn, seqval, cdc_op, ingest_date,
           [person_id::TEXT, store_id::TEXT, territory_id::TEXT, account_number, customer_type]
    FROM customer_cdc
    UNION ALL
    SELECT 'order_header_cdc', sales_order_id, start_lsn, seqval, cdc_op, ingest_date,
           [revision_number::TEXT, order_date::TEXT, due_date::TEXT, ship_date::TEXT,
            order_status::TEXT, online_order_flag::TEXT, customer_id::TEXT, territory_id::TEXT,
            sub_total::TEXT, tax_amt::TEXT, freight::TEXT, total_due::TEXT]
    FROM order_header_cdc
    UNION ALL
    SELECT 'order_detail_cdc', sales_order_detail_id, start_lsn, seqval, cdc_op, ingest_date,
           [sales_order_id::TEXT, order_qty::TEXT, product_id::TEXT, unit_price::TEXT,
            unit_price_discount::TEXT, line_total::TEXT]
    FROM order_detail_cdc
), changes AS (
    SELECT * FROM images
    WHERE cdc_op BETWEEN 1 AND 4
    QUALIFY row_number() OVER (
        PARTITION BY feed, row_key, start_lsn, seqval, cdc_op ORDER BY ingest_date DESC) = 1
), linked AS (
    SELECT *, lag(cdc_op) OVER in_order AS previous_op, lag(image) OVER in_order AS previous_image,
           lag((cdc_op, start_lsn)) OVER in_order IS NOT DISTINCT FROM (3, start_lsn) AS has_before,
           lead((cdc_op, start_lsn)) OVER in_order IS NOT DISTINCT FROM (4, start_lsn) AS has_after
    FROM changes
    WINDOW in_order AS (PARTITION BY feed, row_key ORDER BY start_lsn, seqval, cdc_op)
), findings AS (
    SELECT *, 'insert' AS missing FROM linked WHERE previous_op = 1 AND cdc_op != 2
    UNION ALL SELECT *, 'delete' FROM linked WHERE previous_op != 1 AND cdc_op = 2
    UNION ALL SELECT *, 'before_image' FROM linked WHERE cdc_op = 4 AND NOT has_before
    UNION ALL SELECT *, 'after_image' FROM linked WHERE cdc_op = 3 AND NOT has_after
    UNION ALL SELECT *, 'update' FROM linked
              WHERE previous_op IN (2, 4) AND cdc_op = 3 AND image IS DISTINCT FROM previous_image
)
SELECT feed, row_key, hex(start_lsn) AS start_lsn, seqval, cdc_op, missing FROM findings
