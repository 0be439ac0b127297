WITH holding AS (
    SELECT calendar_date AS month_start, territory_id,
           if(customer_type = 'I', 'Individual', 'Store') AS customer_type
    FROM {{calendar_days}}
    JOIN silver_customer ON valid_from <= calendar_date AND valid_to > calendar_date
    WHERE day(calendar_date) = 1
    QUALIFY row_number() OVER (
        PARTITION BY calendar_date, customer_id ORDER BY valid_from DESC, load_lsn DESC) = 1
)
SELECT month_start, territory_id, customer_type, count(*) AS customer_count
FROM holding
GROUP BY ALL
