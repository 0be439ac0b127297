SELECT * FROM silver_customer
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, load_lsn DESC) = 1
