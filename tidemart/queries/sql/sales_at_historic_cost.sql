WITH matched AS (
    SELECT order_date, order_qty, line_total, standard_cost, product_subcategory_id
    FROM silver_fact f
    LEFT JOIN silver_product p
           ON p.product_id = f.product_id
          AND valid_from <= order_date + 1 AND valid_to > order_date + 1
    QUALIFY row_number() OVER (
        PARTITION BY sales_order_detail_id ORDER BY valid_from DESC, p.load_lsn DESC) = 1
)
SELECT year(order_date)::INT AS order_year, standard_cost IS NOT NULL AS has_version, category_name,
       count(*) AS line_count, sum(line_total) AS total_sales,
       sum(order_qty * standard_cost) AS total_cost,
       sum(line_total) - sum(order_qty * standard_cost) AS margin
FROM matched LEFT JOIN product_subcategory USING (product_subcategory_id)
GROUP BY ALL
