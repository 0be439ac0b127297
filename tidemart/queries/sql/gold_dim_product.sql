SELECT product_id, product_name, product_number, color, standard_cost, list_price,
       subcategory_name, category_name, product_category_id, product_subcategory_id,
       strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
       strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
FROM {{current_products}} LEFT JOIN product_subcategory USING (product_subcategory_id)
