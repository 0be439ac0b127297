WITH per_line AS (
    SELECT sales_order_detail_id, first(cdc_op ORDER BY start_lsn, seqval, cdc_op) AS first_op,
           count(DISTINCT (start_lsn, seqval, cdc_op)) AS change_count
    FROM order_detail_cdc
    WHERE cdc_op IN (1, 2, 4)
    GROUP BY ALL
)
SELECT sales_order_detail_id, sales_order_id, order_qty, product_id, unit_price,
       unit_price_discount, line_total, hex(start_lsn) AS start_lsn, cdc_op AS last_op,
       CASE WHEN cdc_op = 1 THEN 1 WHEN first_op = 2 THEN 2 ELSE 4 END AS net_op, change_count
FROM {{last_detail_changes}} JOIN per_line USING (sales_order_detail_id)
