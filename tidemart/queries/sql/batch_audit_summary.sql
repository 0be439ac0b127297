WITH batches AS (
    SELECT batch_id, count(*) AS step_count,
           count(*) FILTER (audit_status = 'FAILED') AS failed_steps,
           sum(coalesce(rows_inserted, 0))::BIGINT AS rows_inserted,
           sum(coalesce(rows_updated, 0))::BIGINT AS rows_updated,
           sum(coalesce(rows_deleted, 0))::BIGINT AS rows_deleted,
           sum(coalesce(rows_closed, 0))::BIGINT AS rows_closed,
           count(*) FILTER (audit_status = 'SUCCESS' AND process_name ILIKE '%silver%') > 0
               AS silver_succeeded
    FROM etl_run_log
    WHERE batch_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       batch_id IS NOT DISTINCT FROM (SELECT max(batch_id) FROM batches WHERE silver_succeeded)
           AS is_latest_silver,
       max(batch_id) OVER () + 1 AS next_batch_id
FROM batches
