WITH changes AS (
    SELECT feed, row_key, start_lsn, seqval, cdc_op, min(ingest_date) AS first_day
    FROM {{all_changes}}
    GROUP BY ALL
), days AS (
    SELECT feed, ingest_date, count(*) AS delivered_rows, max(start_lsn) AS reached
    FROM {{all_changes}}
    GROUP BY ALL
), judged AS (
    SELECT feed, first_day AS ingest_date,
           cdc_op IN (1, 2, 4)
           AND EXISTS (FROM days d WHERE d.ingest_date < first_day AND reached >= start_lsn) AS is_late
    FROM changes c
)
SELECT feed, ingest_date, delivered_rows, count(is_late) AS new_changes,
       delivered_rows - count(is_late) AS repeated_rows, count(*) FILTER (is_late) AS late_changes
FROM days LEFT JOIN judged USING (feed, ingest_date)
GROUP BY feed, ingest_date, delivered_rows
