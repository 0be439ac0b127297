SELECT order_date, territory_id, count(DISTINCT sales_order_id) AS order_count,
       count(*) AS line_count, coalesce(sum(line_total), 0) AS total_sales
FROM {{last_header_changes}} h JOIN {{last_detail_changes}} d USING (sales_order_id)
WHERE h.cdc_op != 1 AND d.cdc_op != 1
GROUP BY ALL
