SELECT * FROM customer_cdc
WHERE cdc_op = 1 OR cdc_op IN (2, 4) AND account_number IS NOT NULL AND customer_type IS NOT NULL
