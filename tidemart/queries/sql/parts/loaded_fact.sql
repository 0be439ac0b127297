SELECT f.* REPLACE (coalesce(u.order_qty, f.order_qty) AS order_qty,
                    coalesce(u.unit_price, f.unit_price) AS unit_price,
                    coalesce(u.unit_price_discount, f.unit_price_discount) AS unit_price_discount,
                    coalesce(u.line_total, f.line_total) AS line_total,
                    coalesce(u.start_lsn, f.load_lsn) AS load_lsn,
                    if(u.cdc_op IS NULL, f.load_ts, TIMESTAMP '2024-12-03') AS load_ts),
       u.cdc_op IS NOT NULL AS is_corrected
FROM {{fact_with_inserts}} f
LEFT JOIN {{last_valid_details}} u
       ON u.sales_order_detail_id = f.sales_order_detail_id AND u.cdc_op = 4
      AND f.order_date >= DATE '2024-11-26'
      AND (u.order_qty, u.unit_price, u.unit_price_discount)
          != (f.order_qty, f.unit_price, f.unit_price_discount)
