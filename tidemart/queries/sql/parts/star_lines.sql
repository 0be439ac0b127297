SELECT f.* REPLACE (t.territory_id AS territory_id),
       year(order_date)::INT AS order_year,
       date_trunc('month', order_date)::DATE AS month_start,
       p.product_name, p.list_price, p.product_subcategory_id, s.subcategory_name, s.category_name,
       c.customer_type, a.state_province_name, a.country_region_name, t.territory_name
FROM silver_fact f
JOIN {{current_products}} p ON p.product_id = f.product_id
JOIN {{current_customers}} c ON c.customer_id = f.customer_id
LEFT JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
LEFT JOIN {{main_addresses}} a ON a.customer_id = f.customer_id
LEFT JOIN sales_territory t ON t.territory_id = f.territory_id
WHERE year(order_date) BETWEEN 2021 AND 2024
