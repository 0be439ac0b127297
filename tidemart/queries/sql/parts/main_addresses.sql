SELECT * FROM customer_address
WHERE address_type_id = 2
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY address_id) = 1
