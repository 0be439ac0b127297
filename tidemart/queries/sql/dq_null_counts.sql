WITH filled AS (
    SELECT 'silver_fact' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM silver_fact)
    UNPIVOT (filled_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'silver_product' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM silver_product)
    UNPIVOT (filled_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'silver_customer' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM silver_customer)
    UNPIVOT (filled_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'product_cdc' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM product_cdc)
    UNPIVOT (filled_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'customer_cdc' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM customer_cdc)
    UNPIVOT (filled_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'order_header_cdc' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_header_cdc)
    UNPIVOT (filled_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'order_detail_cdc' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_detail_cdc)
    UNPIVOT (filled_count FOR column_name IN (* EXCLUDE (row_count)))
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count,
       null_count / nullif(row_count, 0) AS null_share
FROM filled
