SELECT * FROM product_cdc
WHERE cdc_op = 1
   OR cdc_op IN (2, 4) AND product_name IS NOT NULL AND product_number IS NOT NULL
      AND standard_cost IS NOT NULL AND list_price IS NOT NULL AND sell_start_date IS NOT NULL
