WITH bounds AS (SELECT ingest_date, max(start_lsn) AS bound FROM {{all_changes}} GROUP BY ALL),
     copies AS (SELECT DISTINCT feed, ingest_date FROM {{all_changes}})
SELECT run.ingest_date AS run_date, feed, hex(arg_max(b.bound, c.ingest_date)) AS last_lsn,
       (max(c.ingest_date) + 1)::TIMESTAMP AS last_processed
FROM bounds run
JOIN copies c ON c.ingest_date <= run.ingest_date
JOIN bounds b ON b.ingest_date = c.ingest_date
GROUP BY ALL
