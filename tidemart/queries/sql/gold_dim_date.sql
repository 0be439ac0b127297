SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_key, calendar_date,
       year(calendar_date)::INT AS calendar_year, quarter(calendar_date)::INT AS calendar_quarter,
       'Q' || quarter(calendar_date) AS quarter_name, month(calendar_date)::INT AS calendar_month,
       monthname(calendar_date) AS month_name, dayofweek(calendar_date)::INT + 1 AS day_of_week,
       dayname(calendar_date) AS day_name, isodow(calendar_date) >= 6 AS is_weekend,
       strftime(calendar_date, '%m-%d') IN ('01-01', '12-25') AS is_holiday,
       (SELECT count(*) FROM silver_fact WHERE order_date = calendar_date) AS order_lines
FROM {{calendar_days}}
