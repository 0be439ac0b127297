SELECT h.sales_order_id, sub_total, count(sales_order_detail_id) AS line_count,
       coalesce(sum(line_total), 0) AS lines_total, sub_total - lines_total AS difference,
       coalesce(difference = 0, false) AS balanced
FROM {{last_header_changes}} h
LEFT JOIN {{last_detail_changes}} d ON d.sales_order_id = h.sales_order_id AND d.cdc_op != 1
WHERE h.cdc_op != 1
  AND h.sales_order_id IN (SELECT sales_order_id FROM order_header_cdc WHERE cdc_op = 2)
GROUP BY h.sales_order_id, sub_total
