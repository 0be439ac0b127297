SELECT process_name, count(*) AS total_runs,
       count(*) FILTER (run_status = 'Succeeded') AS succeeded,
       count(*) FILTER (run_status = 'Failed') AS failed,
       count(*) FILTER (run_status = 'InProgress') AS in_progress,
       count(*) FILTER (run_status = 'Cancelled') AS cancelled,
       (round_even(1000 * succeeded / total_runs, 0)::INT * 0.1)::DECIMAL(4, 1) AS success_rate
FROM {{recent_runs}}
GROUP BY process_name
