WITH new_products AS {{merged_products}},
     new_customers AS {{merged_customers}},
     new_fact AS {{loaded_fact}}
SELECT * FROM (
    WITH silver_product AS (FROM new_products),
         silver_customer AS (FROM new_customers),
         silver_fact AS (FROM new_fact)
    SELECT * FROM {{star_lines}}
)
