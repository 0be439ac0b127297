WITH timed AS (
    SELECT process_name, run_start::DATE AS run_date,
           (epoch_us(run_end) - epoch_us(run_start)) // 60000000 AS elapsed
    FROM etl_run_log
)
SELECT process_name, run_date, count(*) AS run_count, min(elapsed) AS min_minutes,
       max(elapsed) AS max_minutes, sum(elapsed)::BIGINT AS total_minutes
FROM timed
WHERE elapsed IS NOT NULL
GROUP BY ALL
