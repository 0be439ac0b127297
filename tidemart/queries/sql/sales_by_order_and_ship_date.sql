WITH flows AS (
    SELECT order_date,
           CASE WHEN year(ship_date) BETWEEN 2021 AND 2024 THEN ship_date END AS shipped,
           sum(line_total) AS sales
    FROM {{star_lines}}
    GROUP BY ALL
)
SELECT calendar_date,
       (SELECT coalesce(sum(sales), 0) FROM flows WHERE order_date = calendar_date)
           AS ordered_sales,
       (SELECT coalesce(sum(sales), 0) FROM flows WHERE shipped = calendar_date) AS shipped_sales,
       (SELECT coalesce(sum(sales), 0) FROM flows
        WHERE order_date <= calendar_date AND coalesce(shipped > calendar_date, true)) AS open_sales
FROM {{calendar_days}}
