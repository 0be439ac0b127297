SELECT * FROM silver_product
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, load_lsn DESC) = 1
