WITH shares AS (
    SELECT (10 * count(*) + count(ship_date) + count(territory_id)) / nullif(12 * count(*), 0)
               AS filled,
           count(*) FILTER (
               order_qty > 0 AND unit_price_discount BETWEEN 0 AND 1
               AND abs(line_total - order_qty * unit_price * (1 - unit_price_discount)) <= 0.01
               AND coalesce(ship_date >= order_date, true)) / nullif(count(*), 0) AS passing,
           (count(*) FILTER (product_state = 'current')
               + count(*) FILTER (customer_state = 'current') + count(*) FILTER (in_calendar)
               + count(territory_name)) / nullif(3 * count(*) + count(territory_id), 0) AS resolving
    FROM {{line_link_states}} LEFT JOIN sales_territory USING (territory_id)
)
SELECT 100 * coalesce(filled, 1) AS completeness, 100 * coalesce(passing, 1) AS accuracy,
       100 * coalesce(resolving, 1) AS consistency,
       (completeness + accuracy + consistency) / 3 AS quality_score
FROM shares
