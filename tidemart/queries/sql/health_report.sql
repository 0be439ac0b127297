SELECT count(*) AS total_runs, count(*) FILTER (run_status = 'Succeeded') AS succeeded,
       count(*) FILTER (run_status = 'Failed') AS failed,
       (round_even(1000 * succeeded / nullif(total_runs, 0), 0)::INT * 0.1)::DECIMAL(4, 1)
           AS success_rate,
       (SELECT count(*) FROM {{long_running_runs}}) AS long_running,
       (SELECT quality_score FROM {{dq_score}}) AS quality_score,
       (SELECT min(latency_minutes) FROM {{etl_latency}}) AS latency_minutes,
       CASE WHEN failed > 0 THEN 'danger'
            WHEN EXISTS {{long_running_runs}} THEN 'warning' ELSE 'good' END AS severity,
       failed > 0 OR EXISTS {{long_running_runs}}
           OR (SELECT quality_score FROM {{dq_score}}) < 95 AS alert
FROM {{recent_runs}}
