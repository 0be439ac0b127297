WITH seen AS (
    SELECT run_status, last_updated,
           unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, last_updated),
                                  last_updated + INTERVAL 24 HOUR, INTERVAL 5 MINUTE)) AS check_time
    FROM etl_run_log
)
SELECT check_time, count(*) AS total_runs,
       count(*) FILTER (run_status = 'Succeeded') AS succeeded,
       count(*) FILTER (run_status = 'Failed') AS failed,
       count(*) FILTER (run_status = 'InProgress') AS in_progress,
       count(*) FILTER (run_status = 'Cancelled') AS cancelled,
       (round_even(1000 * succeeded / total_runs, 0)::INT * 0.1)::DECIMAL(4, 1) AS success_rate
FROM seen
WHERE check_time >= last_updated
GROUP BY check_time
