SELECT sales_order_detail_id, sales_order_id, product_id, customer_id, territory_id,
       strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       CASE WHEN year(ship_date) BETWEEN 2021 AND 2024 THEN strftime(ship_date, '%Y%m%d')::INT END
           AS ship_date_key,
       order_qty::INT AS order_qty, unit_price, unit_price_discount, line_total
FROM {{star_lines}}
