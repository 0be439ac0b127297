WITH RECURSIVE descent AS (
    SELECT run_id, run_status, run_id AS root_run_id, 0::BIGINT AS depth,
           0::BIGINT AS failed_ancestors
    FROM etl_run_log r
    WHERE NOT EXISTS (FROM etl_run_log p WHERE p.run_id = r.parent_run_id)
    UNION ALL
    SELECT r.run_id, r.run_status, p.root_run_id, p.depth + 1,
           p.failed_ancestors + if(p.run_status = 'Failed', 1, 0)
    FROM descent p JOIN etl_run_log r ON r.parent_run_id = p.run_id
)
SELECT run_id, root_run_id, depth, failed_ancestors
FROM etl_run_log LEFT JOIN descent USING (run_id)
