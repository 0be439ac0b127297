SELECT customer_id, concat(first_name, ' ', last_name) AS full_name, account_number,
       if(customer_type = 'I', 'Individual', 'Store') AS customer_type,
       city, state_province_name, country_region_name, territory_id, territory_name,
       strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
       strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
FROM {{current_customers}}
LEFT JOIN {{main_addresses}} USING (customer_id)
LEFT JOIN person ON business_entity_id = person_id
LEFT JOIN sales_territory USING (territory_id)
