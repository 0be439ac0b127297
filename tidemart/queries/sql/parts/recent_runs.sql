SELECT *, epoch_us(TIMESTAMP '2024-12-03') - epoch_us(coalesce(run_end, run_start)) AS elapsed_us
FROM etl_run_log
WHERE last_updated BETWEEN TIMESTAMP '2024-12-02' AND TIMESTAMP '2024-12-03'
