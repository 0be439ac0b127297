SELECT * FROM order_detail_cdc
WHERE cdc_op IN (2, 4)
  AND sales_order_id IS NOT NULL AND order_qty IS NOT NULL AND product_id IS NOT NULL
  AND unit_price IS NOT NULL AND unit_price_discount IS NOT NULL AND line_total IS NOT NULL
