SELECT date_trunc('month', order_date)::DATE AS month_start,
       CASE WHEN cdc_op = 1 THEN 'deleted' WHEN order_date < DATE '2024-11-26' THEN 'too_late'
            ELSE 'not_applied' END AS reason,
       count(*) AS line_count,
       sum(if(cdc_op = 1, f.line_total, f.line_total - s.line_total)) AS overstated_sales
FROM {{loaded_fact}} f JOIN {{last_detail_changes}} s USING (sales_order_detail_id)
WHERE cdc_op = 1 OR f.line_total != s.line_total
GROUP BY ALL
