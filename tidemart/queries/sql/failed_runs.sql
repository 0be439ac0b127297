SELECT run_id, process_name, coalesce(left(run_message, 100), 'Unknown error') AS short_message
FROM {{recent_runs}}
WHERE run_status = 'Failed'
