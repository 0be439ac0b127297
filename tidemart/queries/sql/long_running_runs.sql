SELECT run_id, process_name,
       (round_even(elapsed_us / 600000, 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS duration_minutes
FROM {{recent_runs}}
WHERE run_status = 'InProgress' AND elapsed_us > 1800000000
