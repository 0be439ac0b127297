WITH compared AS (
    SELECT 'product' AS dimension, product_id AS row_key,
           unnest(['color', 'list_price', 'product_name', 'product_subcategory_id',
                   'standard_cost']) AS name,
           unnest([coalesce(u.color, '') != coalesce(c.color, ''),
                   coalesce(u.list_price, 0) != c.list_price,
                   coalesce(u.product_name, '') != c.product_name,
                   coalesce(u.product_subcategory_id, -1) != coalesce(c.product_subcategory_id, -1),
                   coalesce(u.standard_cost, 0) != c.standard_cost]) AS differs
    FROM product_cdc u JOIN {{current_products}} c USING (product_id)
    WHERE cdc_op = 4
    UNION ALL
    SELECT 'customer', customer_id, unnest(['account_number', 'customer_type', 'territory_id']),
           unnest([coalesce(u.account_number, '') != c.account_number,
                   coalesce(u.customer_type, '') != c.customer_type,
                   coalesce(u.territory_id, -1) != coalesce(c.territory_id, -1)])
    FROM customer_cdc u JOIN {{current_customers}} c USING (customer_id)
    WHERE cdc_op = 4
)
SELECT dimension, row_key, string_agg(DISTINCT name, ',' ORDER BY name) AS changed_columns
FROM compared
WHERE differs
GROUP BY ALL
