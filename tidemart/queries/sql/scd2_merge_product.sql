SELECT product_id, product_name, product_number, color, standard_cost, list_price,
       product_subcategory_id, product_model_id, sell_start_date, sell_end_date, discontinued_date,
       strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
       strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, is_current, hex(load_lsn) AS load_lsn
FROM {{merged_products}}
