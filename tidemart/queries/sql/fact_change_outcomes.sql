WITH judged AS (
    SELECT k.sales_order_detail_id, k.cdc_op, c.line_total AS new_total, f.line_total AS old_total,
           CASE WHEN k.cdc_op = 1 THEN 'ignored'
                WHEN c.cdc_op IS NULL THEN 'rejected'
                WHEN k.cdc_op = 2 THEN CASE WHEN f.is_added THEN 'inserted'
                                            WHEN NOT f.is_added THEN 'already_loaded'
                                            ELSE 'waiting' END
                WHEN f.order_date IS NULL THEN 'unknown_line'
                WHEN f.order_date < DATE '2024-11-26' THEN 'too_late'
                WHEN (c.order_qty, c.unit_price, c.unit_price_discount)
                     = (f.order_qty, f.unit_price, f.unit_price_discount) THEN 'unchanged'
                ELSE 'corrected' END AS outcome
    FROM (SELECT DISTINCT sales_order_detail_id, cdc_op FROM order_detail_cdc) k
    LEFT JOIN {{last_valid_details}} c
           ON c.sales_order_detail_id = k.sales_order_detail_id AND c.cdc_op = k.cdc_op
    LEFT JOIN {{fact_with_inserts}} f ON f.sales_order_detail_id = k.sales_order_detail_id
    WHERE k.cdc_op IN (1, 2, 4)
)
SELECT sales_order_detail_id, cdc_op, outcome,
       CASE outcome WHEN 'inserted' THEN new_total WHEN 'corrected' THEN new_total - old_total
                    ELSE 0 END AS sales_delta
FROM judged
