WITH counts AS (
    SELECT 'silver_product' AS table_name, count(is_added) AS rows_inserted, 0 AS rows_updated,
           count(closed_by) AS rows_closed, count(*) FILTER (closed_by = 1) AS rows_deleted,
           (SELECT count(*) FROM product_cdc WHERE cdc_op IN (1, 2, 4))
               - (SELECT count(*) FROM {{valid_product_changes}}) AS rows_rejected,
           count(*) AS rows_total
    FROM {{merged_products}}
    UNION ALL
    SELECT 'silver_customer', count(is_added), 0, count(closed_by), count(*) FILTER (closed_by = 1),
           (SELECT count(*) FROM customer_cdc WHERE cdc_op IN (1, 2, 4))
               - (SELECT count(*) FROM {{valid_customer_changes}}),
           count(*)
    FROM {{merged_customers}}
    UNION ALL
    SELECT 'silver_fact', count(*) FILTER (is_added), count(*) FILTER (is_corrected), 0, 0,
           (SELECT count(*) FROM {{all_changes}} WHERE feed LIKE 'order%' AND cdc_op IN (2, 4))
               - (SELECT count(*) FROM {{valid_headers}})
               - (SELECT count(*) FROM {{valid_details}}),
           count(*)
    FROM {{loaded_fact}}
)
SELECT table_name, (SELECT coalesce(max(batch_id), 0) + 1 FROM etl_run_log) AS batch_id,
       * EXCLUDE (table_name), 'SUCCESS' AS audit_status
FROM counts
