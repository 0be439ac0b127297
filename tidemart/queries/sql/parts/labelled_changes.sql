SELECT *,
       CASE cdc_op WHEN 1 THEN 'DELETE' WHEN 2 THEN 'INSERT' WHEN 3 THEN 'UPDATE_BEFORE'
                   WHEN 4 THEN 'UPDATE_AFTER' ELSE 'UNKNOWN' END AS operation_type
FROM {{all_changes}}
