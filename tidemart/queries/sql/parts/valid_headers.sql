SELECT * FROM order_header_cdc
WHERE cdc_op IN (2, 4)
  AND order_date IS NOT NULL AND due_date IS NOT NULL AND customer_id IS NOT NULL
