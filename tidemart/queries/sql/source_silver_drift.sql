WITH source_products AS (
    SELECT * FROM product_cdc WHERE cdc_op IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY start_lsn DESC, seqval DESC, cdc_op DESC, ingest_date DESC) = 1
), source_customers AS (
    SELECT * FROM customer_cdc WHERE cdc_op IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY start_lsn DESC, seqval DESC, cdc_op DESC, ingest_date DESC) = 1
), products AS (
    SELECT * FROM {{merged_products}} WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, load_lsn DESC) = 1
), customers AS (
    SELECT * FROM {{merged_customers}} WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, load_lsn DESC) = 1
), compared AS (
    SELECT 'product_cdc' AS feed, s.product_id AS row_key, s.cdc_op = 1 AS is_deleted,
           t.product_id IS NOT NULL AS is_stored,
           (s.product_name, s.product_number, s.color, s.standard_cost, s.list_price,
            s.product_subcategory_id, s.product_model_id, s.sell_start_date, s.sell_end_date,
            s.discontinued_date) IS DISTINCT FROM
           (t.product_name, t.product_number, t.color, t.standard_cost, t.list_price,
            t.product_subcategory_id, t.product_model_id, t.sell_start_date, t.sell_end_date,
            t.discontinued_date) AS differs
    FROM source_products s LEFT JOIN products t ON t.product_id = s.product_id
    UNION ALL
    SELECT 'customer_cdc', s.customer_id, s.cdc_op = 1, t.customer_id IS NOT NULL,
           (s.person_id, s.store_id, s.territory_id, s.account_number, s.customer_type)
           IS DISTINCT FROM
           (t.person_id, t.store_id, t.territory_id, t.account_number, t.customer_type)
    FROM source_customers s LEFT JOIN customers t ON t.customer_id = s.customer_id
    UNION ALL
    SELECT 'order_detail_cdc', s.sales_order_detail_id, s.cdc_op = 1, t.order_date IS NOT NULL,
           (s.sales_order_id, s.order_qty, s.product_id, s.unit_price, s.unit_price_discount,
            s.line_total) IS DISTINCT FROM
           (t.sales_order_id, t.order_qty, t.product_id, t.unit_price, t.unit_price_discount,
            t.line_total)
    FROM {{last_detail_changes}} s
    LEFT JOIN {{loaded_fact}} t ON t.sales_order_detail_id = s.sales_order_detail_id
)
SELECT feed, row_key,
       CASE WHEN is_deleted THEN 'not_deleted' WHEN is_stored THEN 'differs' ELSE 'missing' END
           AS drift
FROM compared
WHERE if(is_deleted, is_stored, differs OR NOT is_stored)
