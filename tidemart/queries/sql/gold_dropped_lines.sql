SELECT sales_order_detail_id, product_state, customer_state, in_calendar, line_total
FROM {{line_link_states}}
WHERE sales_order_detail_id NOT IN (SELECT sales_order_detail_id FROM {{star_lines}})
